"""Tests that streaming matches batch results regardless of micro-batching, replays or restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import Warehouse, run, streaming
from tallyhouse.jobs.silver import upsert_rows
from tallyhouse.queries import sql
from tests.archives import APR, FEB, MAR, generate_edge_case_rows, make_txn, write_table
from tests.support import assert_same_rows, land, make_raw_df, collect_rows


def test_stream_ingests_files_exactly_once_with_late_data_and_new_columns(warehouse):
    def run_stream() -> None:
        feed = streaming.file_feed(warehouse, warehouse.config.source("transactions"))
        steps = [streaming.store_and_refine]
        streaming.catch_up(streaming.follow(warehouse, "payments", [feed], steps))

    header = "txn_id,account_id,txn_ts,amount"
    land(warehouse, FEB, transactions=f"{header}\nT1,A1,2026-01-31,5")
    run_stream()
    run_stream()
    land(
        warehouse,
        MAR,
        transactions=f"currency,{header}\nEUR,years late,A1,2019-01-01,5",
    )
    run_stream()
    for layer in ("bronze", "silver"):
        actual = collect_rows(
            warehouse.read(layer, "transactions"), "txn_id", "currency", "_ingest_ts"
        )
        assert_same_rows(actual, [("T1", None, FEB), ("years late", "EUR", MAR)])


def test_alternating_batch_and_streaming_runs_create_no_duplicates(spark, warehouse):
    warehouse = Warehouse(spark, warehouse.config.only("transactions"))
    make_csv = (
        "txn_id,account_id,txn_ts,amount,status\n{},A1,2026-01-31,5,declined".format
    )
    land(warehouse, FEB, transactions=make_csv("T1"))
    run(warehouse, ["bronze", "silver"])

    land(warehouse, MAR, transactions=make_csv("T2"))
    land(warehouse, MAR, "2.csv", transactions=make_csv("T3"))
    feed = streaming.file_feed(
        warehouse, warehouse.config.sources[0], files_per_batch=1
    )
    steps = [streaming.store_and_refine, streaming.raise_decline_alerts]
    streaming.catch_up(streaming.follow(warehouse, "files", [feed], steps))
    assert collect_rows(warehouse.read("gold", "decline_alerts"), "declines") == [(3,)]

    land(warehouse, APR, transactions=make_csv("T4"))
    run(warehouse, ["bronze", "silver"])
    for layer in ("bronze", "silver"):
        actual = collect_rows(
            warehouse.read(layer, "transactions"), "txn_id", "_ingest_ts"
        )
        assert sorted(actual) == [("T1", FEB), ("T2", MAR), ("T3", MAR), ("T4", APR)]


def test_batch_run_ingests_remaining_files_after_stream_failure(spark, warehouse):
    def inject_failure(*_) -> None:
        raise OSError("stopped")

    def run_stream(*steps) -> None:
        feed = streaming.file_feed(
            warehouse, warehouse.config.sources[0], files_per_batch=1
        )
        streaming.catch_up(streaming.follow(warehouse, "files", [feed], steps))

    def get_bronze_txn_ids() -> list[tuple]:
        return sorted(collect_rows(warehouse.read("bronze", "transactions"), "txn_id"))

    warehouse = Warehouse(spark, warehouse.config.only("transactions"))
    for txn_id in "abc":
        land(warehouse, FEB, f"{txn_id} 1.csv", transactions=f"txn_id\n{txn_id}")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream(streaming.store_and_refine, inject_failure)
    assert len(get_bronze_txn_ids()) == 1
    run(warehouse, ["bronze", "silver"])
    assert get_bronze_txn_ids() == [("a",), ("b",), ("c",)]
    run_stream(streaming.store_and_refine)
    assert len(get_bronze_txn_ids()) == 3


def test_late_decline_rewrites_alerts_only_for_affected_date(spark, warehouse):
    def process_declines(batch_id: int, *timestamps: str):
        rows = [
            make_txn(f"{batch_id} {i}", txn_ts=ts, status="declined")
            for i, ts in enumerate(timestamps)
        ]
        raw_df = make_raw_df(spark, warehouse.config.source("transactions"), rows)
        batch = streaming.Batch({"transactions": raw_df}, "stream", batch_id)
        streaming.raise_decline_alerts(warehouse, batch)
        return warehouse.tables("gold")["decline_alerts"]

    alerts_before = process_declines(0, *["2026-01-05", "2026-01-06"] * 3)
    alerts_after = process_declines(1, "2026-01-05")
    assert collect_rows((alerts_after - alerts_before).read(), "declines") == [(4,)]
    assert sorted(collect_rows(alerts_after.read(), "declines")) == [(3,), (4,)]


def test_stream_rejects_append_to_full_load_source(spark, warehouse):
    batch = streaming.Batch({"loans": spark.range(1)}, "stream", 0)
    with pytest.raises(ValueError, match="loaded in full"):
        streaming.store_and_refine(warehouse, batch)
