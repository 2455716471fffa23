"""Scalability tests for rewrites, shuffles, file listing and memory use. All data is synthetic."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import timedelta
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse import Warehouse, streaming
from tallyhouse.jobs import bronze, refresh, silver, upsert
from tallyhouse.operators import versions
from tallyhouse.queries import REPLAYS, REPORTS
from tallyhouse.queries.replay import Replay
from tallyhouse.queries.view import ArchiveView
from tallyhouse.session import get_shuffle_partitions, get_sized_session
from tallyhouse.sources import landing
from tests.archives import APR, FEB, MAR, make_txn, write_archive
from tests.support import land, get_physical_plan, make_raw_df, collect_rows, write_file

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Record the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet
    stdout_lock = Lock()

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        # Capture one plan at a time: jobs write concurrently, and all threads share stdout.
        with stdout_lock:
            plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans


def upsert_raw_rows(warehouse, source: str, *rows: dict):
    spec = warehouse.config.source(source)
    return silver.upsert_rows(warehouse, spec, make_raw_df(warehouse.spark, spec, rows))


def test_updating_recent_row_does_not_rewrite_older_rows_from_same_load(warehouse):
    initial_rows = [
        make_txn("old", FEB, txn_ts="2024-05-01"),
        make_txn("recent", FEB, txn_ts="2026-01-20"),
    ]
    before = upsert_raw_rows(warehouse, "transactions", *initial_rows)
    after = upsert_raw_rows(
        warehouse, "transactions", make_txn("recent", MAR, amount="7")
    )
    assert collect_rows((before - after).read(), "txn_id") == [("recent",)]
    final = upsert_raw_rows(warehouse, "transactions", make_txn("old", APR, amount="9"))
    assert sorted(collect_rows(final.read(), "txn_id", "amount")) == [
        ("old", 9),
        ("recent", 7),
    ]


def test_large_batch_keys_are_not_broadcast(warehouse, monkeypatch, written_plans):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_BATCH_BYTES", 0)
    for delivered_at in (FEB, MAR):
        upsert_raw_rows(warehouse, "transactions", make_txn("T1", delivered_at))
    (join_plan,) = (plan for plan in written_plans if "_arriving_ts" in plan)
    assert "SortMergeJoin" in join_plan and "regexp_extract" not in join_plan


@pytest.fixture
def listed_keys(monkeypatch) -> list[str]:
    """Record the keys that upserts materialize to join back to the full stored rows."""
    keys = []
    original_materialize = upsert.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        keys.extend(row[0] for row in materialized_df.collect())
        return materialized_df

    monkeypatch.setattr(upsert, "materialize", materialize_spy)
    return keys


def test_full_load_materializes_only_keys_it_does_not_supersede(warehouse, listed_keys):
    def make_accounts(customer_id: str, **delivery_times) -> list[dict]:
        base_row = {"customer_id": customer_id}
        return [
            base_row | {"account_id": key, "delivered_at": ts}
            for key, ts in delivery_times.items()
        ]

    upsert_raw_rows(
        warehouse,
        "accounts",
        *make_accounts("C2", moved=MAR, gone=MAR, late=MAR, tied=MAR),
    )
    table = upsert_raw_rows(
        warehouse,
        "accounts",
        *make_accounts("C1", moved=APR, new=APR, late=FEB, tied=MAR),
    )
    assert sorted(listed_keys) == ["gone", "late", "tied"]
    expected = [
        ("gone", "C2"),
        ("late", "C2"),
        ("moved", "C1"),
        ("new", "C1"),
        ("tied", "C2"),
    ]
    assert sorted(collect_rows(table.read(), "account_id", "customer_id")) == expected


def test_refine_does_not_cache_input(spark, warehouse, written_plans):
    spec = warehouse.config.source("transactions")
    silver.refine_rows(
        warehouse, spec, make_raw_df(spark, spec, [make_txn("T1"), make_txn(None)])
    )
    assert len(written_plans) == 2 and "InMemoryRelation" not in str(written_plans)
    assert [table.read().count() for table in warehouse.tables("silver").values()] == [
        1,
        1,
    ]


def test_file_listing_task_count_is_bounded(spark, warehouse, tmp_path):
    paths = [write_file(tmp_path / f"{i}.csv", "txn_id\nT1") for i in range(100)]
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        df = landing.read_files(spark, warehouse.config.source("transactions"), paths)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert df.count() == 100
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    assert (
        max(
            tracker.getStageInfo(stage).numTasks
            for job in jobs
            for stage in job.stageIds
        )
        <= 32
    )


def test_stream_reads_each_landed_file_once(warehouse, monkeypatch):
    read_paths, original_read = [], landing.read_files

    def read_spy(spark, spec, paths):
        read_paths.extend(paths)
        return original_read(spark, spec, paths)

    monkeypatch.setattr(landing, "read_files", read_spy)
    land(
        warehouse,
        FEB,
        transactions="txn_id,account_id,txn_ts,amount\nT1,A1,2026-01-31,5",
    )
    feed = streaming.file_feed(warehouse, warehouse.config.source("transactions"))
    streaming.catch_up(
        streaming.follow(warehouse, "files", [feed], [streaming.store_and_refine])
    )
    assert len(read_paths) == warehouse.read("silver", "transactions").count() == 1


def test_rule_change_materializes_only_keys_with_no_valid_row(
    spark, warehouse, listed_keys
):
    spec = warehouse.config.source("transactions")
    rows = [
        make_txn("T1", status="POSTED"),
        make_txn("T2", status="Declined"),
        make_txn("T3", status=None),
    ]
    bronze.backfill_source(
        warehouse, spec, make_raw_df(spark, spec, rows), silver.refine_source
    )
    silver.refine_source(
        warehouse, replace(spec, lowercase=["status"], required=["status"])
    )
    assert listed_keys == ["T3"]
    actual = collect_rows(warehouse.read("silver", spec.name), "txn_id", "status")
    assert sorted(actual) == [("T1", "posted"), ("T2", "declined"), ("T3", None)]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_write_partitioned_by_delivery_does_not_sort(spark, tmp_path, file_format):
    table_clauses = (
        f"USING {file_format} PARTITIONED BY (delivery) LOCATION '{tmp_path}'"
    )
    spark.sql(f"CREATE TABLE delivered (id bigint, delivery bigint) {table_clauses}")
    try:
        (plan,) = spark.sql(
            "EXPLAIN INSERT INTO delivered SELECT id, id % 3 FROM range(9)"
        ).first()
    finally:
        spark.sql("DROP TABLE delivered")
    assert "WriteFiles" in plan and "Sort [" not in plan


def test_backfill_exceeding_open_file_limit_writes_one_part_per_delivery(
    spark, warehouse
):
    spec = warehouse.config.source("transactions")
    rows = [(f"T{i}", FEB + timedelta(days=i % 30)) for i in range(60)]
    raw_df = make_raw_df(spark, spec, [make_txn(*row) for row in rows]).coalesce(1)
    bronze.backfill_source(warehouse, spec, raw_df)
    bronze_table = warehouse.tables("bronze")[spec.name]
    assert len(bronze_table.parts) == 30
    assert sorted(collect_rows(bronze_table.read(), "txn_id", "_ingest_ts")) == sorted(
        rows
    )


@pytest.fixture(scope="module")
def bulky_archive(spark, tmp_path_factory) -> str:
    """Create an archive with about 40 MB of transactions in ten files."""
    archive_dir = tmp_path_factory.mktemp("bulky")
    df = spark.range(0, 40_000, 1, 10).selectExpr(
        "lpad(id, 1000, 'T') AS txn_id", "TIMESTAMP '2026-02-01' AS delivered_at"
    )
    df.write.parquet(str(archive_dir / "raw_transactions.parquet"), compression="none")
    return str(archive_dir)


@pytest.fixture
def one_core(spark):
    """Return a session that splits input files as if it had a single core."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


def test_report_input_partition_count_scales_with_input_size(one_core, bulky_archive):
    assert (
        ArchiveView(one_core, bulky_archive)
        .typed("transactions")
        .rdd.getNumPartitions()
        >= 3
    )


def test_stream_reads_backlog_in_small_partitions(one_core, warehouse, bulky_archive):
    warehouse = Warehouse(one_core, warehouse.config)
    partition_counts = []

    def record_partition_count(_, batch: streaming.Batch) -> None:
        partition_counts.append(batch.rows["transactions"].rdd.getNumPartitions())

    spec = warehouse.config.source("transactions")
    feed = streaming.row_feed(
        one_core, spec, f"{bulky_archive}/raw_transactions.parquet"
    )
    streaming.catch_up(
        streaming.follow(warehouse, "backlog", [feed], [record_partition_count])
    )
    assert len(partition_counts) == 1 and partition_counts[0] >= 3


@pytest.fixture
def one_partition(spark):
    """Return a session configured with a single shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture
def outgrown_archive(tmp_path, monkeypatch) -> str:
    """Create a tiny archive and lower the target shuffle partition size so it needs several."""
    monkeypatch.setattr("tallyhouse.session.STORED_BYTES_PER_SHUFFLE_PARTITION", 4096)
    customers = [
        {"customer_id": "C1", "email": "someone@bank.example", "delivered_at": FEB}
    ]
    transactions = [
        make_txn("T1", FEB),
        make_txn("T1", FEB),
        make_txn("T2", FEB, status="declined"),
    ]
    return write_archive(tmp_path, customers=customers, transactions=transactions)


def min_shuffle_partitions(*plans: str) -> int:
    """Return the smallest partition count of any shuffle on ``txn_id`` in the plans."""
    return min(
        map(
            int,
            re.findall(r"hashpartitioning\(.*txn_id#\d+, (\d+)\)", "\n".join(plans)),
        )
    )


def test_sized_session_inherits_parent_config_without_modifying_it(one_partition):
    one_partition.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert get_sized_session(one_partition, 2**20) is one_partition
    sized_session = get_sized_session(one_partition, 2**30)
    assert sized_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert (
        get_shuffle_partitions(sized_session),
        get_shuffle_partitions(one_partition),
    ) == (16, 1)


@pytest.mark.parametrize("name", ["gated_mart_publish", "resume_stopped_run"])
def test_replay_scales_shuffle_partitions_with_archive_size(
    one_partition, outgrown_archive, written_plans, name
):
    assert REPLAYS[name](one_partition, outgrown_archive).count() == 1
    assert (
        min_shuffle_partitions(*written_plans)
        > 1
        == get_shuffle_partitions(one_partition)
    )


def test_upsert_shuffles_numeric_part_ids_instead_of_directory_names(
    warehouse, monkeypatch
):
    dtypes = {}
    original_materialize = upsert.materialize

    def materialize_spy(df):
        dtypes.update(df.dtypes)
        return original_materialize(df)

    monkeypatch.setattr(upsert, "materialize", materialize_spy)
    upsert_raw_rows(
        warehouse, "transactions", make_txn("T1", FEB), make_txn("T2", FEB, amount="2")
    )
    table = upsert_raw_rows(warehouse, "transactions", make_txn("T1", MAR, amount="7"))
    assert dtypes["_part"] == "bigint"
    assert sorted(collect_rows(table.read(), "txn_id", "amount")) == [
        ("T1", 7),
        ("T2", 2),
    ]


def test_ticket_quantiles_scale_shuffle_and_sketch_partitions(
    one_partition, outgrown_archive
):
    report_df = REPORTS["approx_ticket_quantiles"](one_partition, outgrown_archive)
    plan = get_physical_plan(report_df)
    sketch_partitions = int(re.search(r"\) Coalesce\n.*\nArguments: (\d+)", plan)[1])
    assert (
        sketch_partitions
        >= min_shuffle_partitions(plan)
        > 1
        == get_shuffle_partitions(one_partition)
    )
    assert collect_rows(report_df, "transactions", "p50") == [(1, 10)]


def test_decline_model_scales_shuffle_partitions(
    one_partition, outgrown_archive, written_plans
):
    predictions_df = REPORTS["decline_model"](one_partition, outgrown_archive)
    assert min_shuffle_partitions(*written_plans) > 1
    assert sorted(collect_rows(predictions_df, "txn_id", "declined")) == [
        ("T1", False),
        ("T2", True),
    ]


def test_recent_transactions_report_scales_shuffle_partitions(
    one_partition, outgrown_archive
):
    report_df = REPORTS["recent_posted_transactions"](one_partition, outgrown_archive)
    assert min_shuffle_partitions(get_physical_plan(report_df)) > 1
    assert collect_rows(report_df, "txn_id") == [("T1",)]


def test_declines_report_scales_shuffle_partitions(one_partition, outgrown_archive):
    report_df = REPORTS["most_declines_channel"](one_partition, outgrown_archive)
    assert min_shuffle_partitions(get_physical_plan(report_df)) > 1
    assert collect_rows(report_df) == [("card", 1)]


def test_customer_activity_aggregates_history_only_within_lookback_window(warehouse):
    def upsert_and_refresh(*transactions: dict) -> tuple:
        upsert_raw_rows(warehouse, "transactions", *transactions)
        refresh.refresh_customer_activity(warehouse)
        activity_df = warehouse.read("gold", "customer_activity")
        return (
            collect_rows(activity_df, "txn_count_90d"),
            warehouse.read("gold", "account_days").count(),
        )

    upsert_raw_rows(
        warehouse,
        "accounts",
        {"account_id": "A1", "customer_id": "C1", "delivered_at": FEB},
    )
    old_txn = make_txn("old", FEB, txn_ts="2025-01-01 12:00:00")
    assert upsert_and_refresh(
        old_txn, make_txn("anchor", FEB, txn_ts="2026-01-20")
    ) == ([(1,)], 1)
    assert upsert_and_refresh(
        make_txn("anchor", MAR, txn_ts="2025-04-01 12:00:00")
    ) == ([(2,)], 2)
    assert upsert_and_refresh(
        make_txn("anchor", APR, txn_ts="2025-04-01 12:00:00.000001")
    ) == ([(1,)], 1)


@pytest.fixture
def catch_up_backlog(one_partition, warehouse, tmp_path):
    """Return a function that streams four files, one per partition, through the given steps."""
    one_partition.conf.set("spark.sql.files.openCostInBytes", "16m")
    warehouse, input_path = Warehouse(one_partition, warehouse.config), str(
        tmp_path / "inbox"
    )
    exprs = ["string(id) AS txn_id", "'A1' AS account_id", "'2026-01-20' AS txn_ts"]
    exprs += ["'5' AS amount", "TIMESTAMP '2026-02-01' AS delivered_at"]
    one_partition.range(0, 8, 1, 4).selectExpr(*exprs).write.parquet(input_path)

    def process_backlog(*steps) -> Warehouse:
        feed = streaming.row_feed(
            one_partition, warehouse.config.source("transactions"), input_path
        )
        streaming.catch_up(streaming.follow(warehouse, "backlog", [feed], steps))
        return warehouse

    return process_backlog


def test_stream_refine_matches_shuffle_partitions_to_input(
    catch_up_backlog, written_plans
):
    warehouse = catch_up_backlog(streaming.store_and_refine)
    assert (
        min_shuffle_partitions(*written_plans),
        get_shuffle_partitions(warehouse.spark),
    ) == (4, 1)
    assert warehouse.read("silver", "transactions").count() == 8


def test_stream_daily_mart_update_matches_shuffle_partitions_to_input(
    catch_up_backlog, written_plans
):
    warehouse = catch_up_backlog(
        streaming.upsert_silver, streaming.update_daily_transactions
    )
    assert min_shuffle_partitions(*written_plans) == 4
    assert collect_rows(
        warehouse.read("gold", "daily_transactions_live"), "txn_count"
    ) == [(8,)]


def test_dashboard_replay_scales_shuffle_partitions_with_bronze_size(
    one_partition, outgrown_archive, written_plans
):
    dashboard_df = REPLAYS["live_sql_dashboard"](one_partition, outgrown_archive)
    assert collect_rows(dashboard_df.where("measure = 'transactions'"), "value") == [
        (2,)
    ]
    assert (
        min_shuffle_partitions(*written_plans)
        > 1
        == get_shuffle_partitions(one_partition)
    )


@pytest.fixture(scope="module")
def long_history(spark, tmp_path_factory) -> str:
    """Write about 40 MB of valid transactions in ten files: 25% declined, two delivered later."""
    archive_dir = tmp_path_factory.mktemp("history")
    df = spark.range(0, 40_000, 1, 10).selectExpr(
        "lpad(id, 1000, 'T') AS txn_id",
        "'A1' AS account_id",
        "'2026-01-20' AS txn_ts",
        "'5' AS amount",
        "'card' AS channel",
        "if(id % 4 = 0, 'declined', 'posted') AS status",
        "timestamp(if(id < 2, '2026-03-01', '2026-02-01')) AS delivered_at",
    )
    df.write.parquet(str(archive_dir / "raw_transactions.parquet"), compression="none")
    return str(archive_dir)


@pytest.fixture
def large_splits(one_core):
    """Return a session configured to read all of ``long_history`` as a single partition."""
    one_core.conf.set(MAX_PARTITION_BYTES_KEY, "128m")
    return one_core


@pytest.fixture
def sorting_tasks(monkeypatch) -> list[int]:
    """Record the input partition count of each deduplication, before its shuffle."""
    partition_counts = []
    original_dedupe = versions.dedupe_latest

    def dedupe_spy(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_dedupe(df, *args)

    monkeypatch.setattr(versions, "dedupe_latest", dedupe_spy)
    return partition_counts


def test_decline_model_dedupes_small_splits_despite_large_session_split_size(
    large_splits, long_history, sorting_tasks
):
    assert REPORTS["decline_model"](large_splits, long_history).count() == 40_000
    assert sorting_tasks[0] >= 3
    assert large_splits.conf.get(MAX_PARTITION_BYTES_KEY) == "128m"


@pytest.mark.parametrize("switch", ["enabled", "coalescePartitions.enabled"])
def test_recent_transactions_report_scales_shuffle_partitions_without_aqe(
    one_partition, outgrown_archive, switch
):
    one_partition.conf.set(f"spark.sql.adaptive.{switch}", "false")
    report_df = REPORTS["recent_posted_transactions"](one_partition, outgrown_archive)
    assert (
        min_shuffle_partitions(get_physical_plan(report_df))
        > 1
        == get_shuffle_partitions(one_partition)
    )
    assert collect_rows(report_df, "txn_id") == [("T1",)]


@pytest.mark.parametrize(("split", "tasks"), [("1GB", 3), ("134217728", 3), ("5m", 10)])
def test_declines_report_caps_split_size_and_respects_smaller_session_setting(
    one_core, long_history, sorting_tasks, split, tasks
):
    one_core.conf.set(MAX_PARTITION_BYTES_KEY, split)
    assert collect_rows(REPORTS["most_declines_channel"](one_core, long_history)) == [
        ("card", 10_000)
    ]
    assert sorting_tasks[0] >= tasks


def test_stream_replay_dedupes_small_splits_despite_large_session_split_size(
    large_splits, long_history, sorting_tasks
):
    large_splits.conf.set("spark.sql.parquet.compression.codec", "none")
    daily_df = REPLAYS["stream_daily_transactions"](large_splits, long_history)
    assert collect_rows(daily_df, "txn_count", "decline_rate_pct") == [(40_000, 25)]
    assert sorting_tasks[0] >= 3
    assert large_splits.conf.get(MAX_PARTITION_BYTES_KEY) == "128m"


def test_rule_change_replay_dedupes_bronze_in_small_splits(
    large_splits, long_history, sorting_tasks
):
    large_splits.conf.set("spark.sql.parquet.compression.codec", "none")
    assert not REPLAYS["run_after_rule_change"](large_splits, long_history).isEmpty()
    assert sorting_tasks[0] >= 3


def write_single_file_archive(df, archive_dir, row_group_mb: int = 128) -> str:
    """Append the transactions to an archive as a single uncompressed Parquet file."""
    options = {
        "parquet.block.size": row_group_mb * 2**20,
        "parquet.enable.dictionary": False,
    }
    writer = df.coalesce(1).write.options(compression="none", **options)
    writer.parquet(str(archive_dir / "raw_transactions.parquet"), mode="append")
    return str(archive_dir)


@pytest.fixture
def history_rows(spark, long_history):
    return spark.read.parquet(f"{long_history}/raw_transactions.parquet")


@pytest.fixture
def largest_sorts(monkeypatch) -> list[int]:
    """Record the row count of the largest pre-shuffle partition in each deduplication."""
    max_row_counts = []
    original_dedupe = versions.dedupe_latest

    def dedupe_spy(df, *args):
        max_row_counts.append(
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        return original_dedupe(df, *args)

    monkeypatch.setattr(versions, "dedupe_latest", dedupe_spy)
    return max_row_counts


@pytest.mark.parametrize(
    ("key", "declines"), [("txn_id", 10_000), ("repeat('T', 1000)", 0)]
)
def test_declines_report_repartitions_large_row_group_even_with_skewed_key(
    spark, history_rows, tmp_path, largest_sorts, key, declines
):
    df = history_rows.withColumn("txn_id", F.expr(key))
    report_df = REPORTS["most_declines_channel"](
        spark, write_single_file_archive(df, tmp_path)
    )
    assert collect_rows(report_df) == [("card", declines)]
    assert largest_sorts[0] < 20_000


def test_replay_repartitions_large_row_group_and_preserves_source_file_lineage(
    spark, history_rows, tmp_path, largest_sorts
):
    write_single_file_archive(
        history_rows.limit(1).withColumn("txn_id", F.lit("T1")), tmp_path
    )
    replay, spec = Replay.of(
        spark, write_single_file_archive(history_rows, tmp_path), "transactions"
    )
    silver_df = replay.store_silver().read("silver", spec.name)
    small_file, large_file = sorted(
        tmp_path.glob("*/*.parquet"), key=lambda file: file.stat().st_size
    )
    rows_per_file = dict(collect_rows(silver_df.groupBy("_source_file").count()))
    assert rows_per_file == {small_file.name: 1, large_file.name: 40_000}
    assert largest_sorts[0] < 20_000


def test_large_file_with_small_row_groups_is_shuffled_only_by_key(
    spark, history_rows, tmp_path
):
    view = ArchiveView(
        spark, write_single_file_archive(history_rows, tmp_path, row_group_mb=4)
    )
    assert get_physical_plan(view.silver("transactions")).count(") Exchange") == 1


def test_large_row_group_scan_uses_predicate_pushdown_and_column_pruning(
    spark, history_rows, tmp_path
):
    raw_df = ArchiveView(spark, write_single_file_archive(history_rows, tmp_path)).raw(
        "transactions"
    )
    plan = get_physical_plan(raw_df.where("status = 'declined'").select("channel"))
    assert "EqualTo(status,declined)" in plan and "txn_id" not in plan
