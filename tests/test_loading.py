"""Tests for bronze and silver jobs: reruns, out-of-order loads, failure recovery and rebuilds."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from tallyhouse import Warehouse, run
from tallyhouse.frames import create_small_df
from tallyhouse.jobs import bronze, silver
from tallyhouse.jobs.summaries import refine_summary
from tallyhouse.queries import sql
from tallyhouse.storage.tables import TableGroup
from tests.archives import APR, FEB, JAN, MAR, generate_edge_case_rows, make_txn
from tests.support import (
    assert_same_rows,
    land,
    get_physical_plan,
    make_raw_df,
    collect_rows,
    write_file,
)

HEADER = "txn_id,account_id,txn_ts,amount"
LOAD_STAGES = ["bronze", "silver"]


def with_single_source(warehouse: Warehouse, source: str, **overrides) -> Warehouse:
    spec = replace(warehouse.config.source(source), **overrides)
    return Warehouse(warehouse.spark, replace(warehouse.config, sources=[spec]))


def get_row_counts(warehouse: Warehouse) -> tuple:
    return collect_rows(
        refine_summary(warehouse), "bronze_rows", "silver_rows", "quarantined"
    )[0]


def test_reloading_undated_file_appends_to_bronze_and_quarantine_but_not_silver(
    warehouse,
):
    warehouse = with_single_source(warehouse, "transactions", path="payments.csv")
    write_file(
        f"{warehouse.landing.path}/payments.csv",
        f"{HEADER}\nT1,A1,2026-01-05,5\nT2,A1,,",
    )
    for now, expected in [(FEB, (2, 1, 1)), (FEB, (2, 1, 1)), (MAR, (4, 1, 2))]:
        run(warehouse, LOAD_STAGES, now=now)
        assert get_row_counts(warehouse) == expected


def test_full_load_overwrites_bronze_and_quarantine_without_deleting_from_silver(
    warehouse,
):
    warehouse = with_single_source(warehouse, "accounts")
    deliveries = {
        FEB: "A1,C1,1\nA2,C1,1\nA3,,1",
        MAR: "A2,C1,",
        JAN: "A2,C1,0\nA4,C1,0\nA5,,0",
    }
    for delivered_at, lines in deliveries.items():
        land(
            warehouse, delivered_at, accounts=f"account_id,customer_id,balance\n{lines}"
        )
        run(warehouse, LOAD_STAGES)
    assert collect_rows(warehouse.read("bronze", "accounts"), "_ingest_ts") == [(MAR,)]
    assert warehouse.read("bronze", "accounts_history").count() == 7
    assert warehouse.read("silver", "accounts_quarantine").isEmpty()
    balances = collect_rows(
        warehouse.read("silver", "accounts"), "account_id", "balance"
    )
    assert_same_rows(balances, [("A1", 1), ("A2", None), ("A4", 0)])


def test_new_column_evolves_bronze_and_silver_schemas_and_preserves_lineage(warehouse):
    warehouse = with_single_source(warehouse, "transactions")
    land(warehouse, FEB, transactions=f"{HEADER}\nT1,A1,2026-01-05,5")
    run(warehouse, LOAD_STAGES)
    land(warehouse, MAR, transactions=f"currency,{HEADER}\nEUR,T2,A1,2026-02-05,5")
    run(warehouse, LOAD_STAGES)
    columns = ("txn_id", "currency", "_source_file", "_source_system", "_ingest_ts")
    expected = [
        ("T1", None, "1.csv", "payments", FEB),
        ("T2", "EUR", "1.csv", "payments", MAR),
    ]
    for layer in LOAD_STAGES:
        assert_same_rows(
            collect_rows(warehouse.read(layer, "transactions"), *columns), expected
        )


@pytest.mark.parametrize("commits_before_stop", [0, 1, 2, 3])
def test_rerun_recovers_from_failure_at_any_commit(
    warehouse, monkeypatch, commits_before_stop
):
    warehouse = with_single_source(warehouse, "transactions")
    land(warehouse, FEB, transactions=f"{HEADER}\nT1,A1,2026-01-05,5\nT2,A1,,")
    land(warehouse, MAR, transactions=f"{HEADER}\nT1,A1,2026-01-05,7")
    original_commit, commits = TableGroup.commit, []

    def failing_commit(*args) -> None:
        if len(commits) == commits_before_stop:
            raise OSError("stopped")
        commits.append(original_commit(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(TableGroup, "commit", failing_commit)
        run(warehouse, LOAD_STAGES)
    assert warehouse.group("silver", "transactions").version == commits_before_stop // 2

    run(warehouse, LOAD_STAGES)
    recovered_version = warehouse.group("silver", "transactions").version
    run(warehouse, LOAD_STAGES)
    assert get_row_counts(warehouse) == (3, 1, 1)
    assert collect_rows(warehouse.read("silver", "transactions"), "amount") == [(7,)]
    assert warehouse.group("silver", "transactions").version == recovered_version


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    warehouse = with_single_source(warehouse, "transactions")
    spec = warehouse.config.source("transactions")
    raw_df = make_raw_df(
        spark,
        spec,
        [make_txn("T1"), make_txn("T1", MAR), make_txn("T2"), make_txn(None)],
    ).coalesce(2)
    bronze.backfill_source(warehouse, spec, raw_df.mapInArrow(fail_once, raw_df.schema))
    silver.refine_rows(warehouse, spec, raw_df.mapInArrow(fail_once, raw_df.schema))
    assert get_row_counts(warehouse) == (4, 2, 1)


def test_rebuild_applies_changed_rules_to_previous_loads(warehouse):
    land(
        warehouse,
        FEB,
        transactions=f"{HEADER},channel\nT1,A1,2026-01-05,5,CARD\nT2,A1,2026,5,",
    )
    run(with_single_source(warehouse, "transactions"), LOAD_STAGES)
    strict_warehouse = with_single_source(
        warehouse, "transactions", lowercase=["channel"], required=["channel"]
    )
    run(strict_warehouse, LOAD_STAGES, rebuild=True)
    assert get_row_counts(strict_warehouse) == (2, 1, 1)
    assert collect_rows(strict_warehouse.read("silver", "transactions"), "channel") == [
        ("card",)
    ]


def test_regular_run_applies_changed_rules_to_previous_loads_without_deleting_rows(
    warehouse,
):
    csv_text = (
        f"{HEADER},status\nT1,A1,2026,5,POSTED\nT2,A1,2026,5,\nT3,A1,2026,5,Pending"
    )
    land(warehouse, FEB, transactions=csv_text)
    land(warehouse, MAR, transactions=f"{HEADER}\nT3,A1,2026,7")
    run(with_single_source(warehouse, "transactions"), LOAD_STAGES)
    strict_warehouse = with_single_source(
        warehouse, "transactions", lowercase=["status"], required=["status"]
    )
    for _ in range(2):
        run(strict_warehouse, LOAD_STAGES)
        actual = collect_rows(
            strict_warehouse.read("silver", "transactions"),
            "txn_id",
            "status",
            "amount",
        )
        assert sorted(actual) == [
            ("T1", "posted", 5),
            ("T2", None, 5),
            ("T3", "pending", 5),
        ]
        quarantined = collect_rows(
            strict_warehouse.read("silver", "transactions_quarantine"), "txn_id"
        )
        assert sorted(quarantined) == [("T2",), ("T3",)]


def test_column_type_change_rebuilds_table(warehouse):
    land(warehouse, FEB, accounts="account_id,customer_id,balance\nA1,C1,1.5")
    run(with_single_source(warehouse, "accounts"), LOAD_STAGES)
    run(
        with_single_source(warehouse, "accounts", columns={"balance": "string"}),
        LOAD_STAGES,
    )
    assert collect_rows(warehouse.read("silver", "accounts"), "balance") == [("1.5",)]


@pytest.mark.parametrize("load_type", ["incremental", "full"])
def test_file_added_to_loaded_delivery_is_ingested_once(warehouse, load_type):
    warehouse = with_single_source(warehouse, "transactions", load_type=load_type)
    for file_number, expected in [(1, (2, 1, 1)), (2, (4, 2, 2)), (2, (4, 2, 2))]:
        land(
            warehouse,
            FEB,
            f"{file_number}.csv",
            transactions=f"{HEADER}\nT{file_number},A1,2026,5\nT9,,,",
        )
        run(warehouse, LOAD_STAGES)
        assert get_row_counts(warehouse) == expected


def test_empty_and_unreadable_deliveries_do_not_block_other_deliveries(warehouse):
    warehouse = with_single_source(warehouse, "transactions")
    land(warehouse, JAN, "_SUCCESS", transactions="")
    land(warehouse, FEB, transactions=f"{HEADER}\nT1,A1,2026,5")
    run(warehouse, LOAD_STAGES)
    # Force a read failure: the file has a .gz extension but is not compressed.
    land(warehouse, MAR, "1.csv.gz", transactions=HEADER)
    land(warehouse, APR, transactions=f"{HEADER}\nT2,A1,2026,5")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run(warehouse, LOAD_STAGES)
    assert get_row_counts(warehouse) == (2, 2, 0)


def test_upsert_does_not_force_broadcast_join(spark, warehouse, set_conf, monkeypatch):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    spec = warehouse.config.source("transactions")
    for delivered_at in (MAR, FEB):
        silver.upsert_rows(
            warehouse, spec, make_raw_df(spark, spec, [make_txn("T1", delivered_at)])
        )
    assert "SortMergeJoin" in str(plans) and "Broadcast" not in str(plans)


def test_refine_source_raises_if_source_is_not_loaded(warehouse):
    with pytest.raises(LookupError, match="has not been loaded"):
        silver.refine_source(warehouse, warehouse.config.source("loans"))


def test_backfill_skips_loads_already_in_bronze(spark, warehouse):
    spec = warehouse.config.source("transactions")
    for rows in ([make_txn("T1", FEB)], [make_txn("T1", FEB), make_txn("T2", MAR)]):
        bronze.backfill_source(warehouse, spec, make_raw_df(spark, spec, rows))
    assert sorted(collect_rows(warehouse.read("bronze", spec.name), "txn_id")) == [
        ("T1",),
        ("T2",),
    ]


def test_delivery_can_be_loaded_from_dataframe(spark, warehouse):
    df = create_small_df(
        spark, [("A1", "export")], "account_id string, _source_file string"
    )
    for delivered_at in (FEB, MAR):
        bronze.load_rows(
            warehouse, warehouse.config.source("accounts"), df, delivered_at
        )
    assert collect_rows(warehouse.read("bronze", "accounts")) == [
        ("A1", "export", "core_banking", MAR)
    ]


def test_upsert_rewrites_only_affected_parts_and_timestamps_only_upserted_rows(
    spark, warehouse
):
    spec = warehouse.config.source("transactions")
    initial_df = make_raw_df(
        spark,
        spec,
        [make_txn("old", JAN), make_txn("fixed", FEB), make_txn("beside", FEB)],
    )
    updates_df = make_raw_df(
        spark, spec, [make_txn("fixed", MAR, status=None), make_txn("new", MAR)]
    )
    before = silver.upsert_rows(warehouse, spec, initial_df, MAR)
    after = silver.upsert_rows(warehouse, spec, updates_df, APR)
    assert_same_rows(
        collect_rows(after.read(), "txn_id", "status", "_silver_updated_ts"),
        [
            ("old", "posted", MAR),
            ("beside", "posted", MAR),
            ("fixed", None, APR),
            ("new", "posted", APR),
        ],
    )
    assert sorted(collect_rows((before - after).read(), "txn_id")) == [
        ("beside",),
        ("fixed",),
    ]
