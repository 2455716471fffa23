"""Tests for deduplication, record versioning and filters relative to the latest timestamp."""

from __future__ import annotations

from datetime import UTC, timedelta

from hypothesis import given
from hypothesis import strategies as st

from tallyhouse import load_config
from tallyhouse.frames import create_small_df
from tallyhouse.operators import versions
from tallyhouse.operators.cleaning import conform_to_schema
from tallyhouse.operators.recency import filter_by_high_watermark, filter_trailing_days
from tests.archives import APR, FEB, JAN, MAR, make_txn
from tests.support import assert_same_rows, make_raw_df, collect_rows

TRANSACTIONS_SOURCE = load_config().source("transactions")
PER_LOAD_SCHEMA = "id string, value string, _ingest_ts timestamp"

number = st.none() | st.integers(0, 2)
text = st.sampled_from([None, "a", "B", "\uffee", "\U0001f3e6"])


@given(
    st.lists(st.tuples(number, text, number, text), min_size=10, max_size=60),
    st.integers(1, 4),
)
def test_dedupe_matches_brute_force_regardless_of_partitioning(
    spark, rows, num_partitions
):
    def sort_key(row: tuple) -> list[tuple]:
        return [(row[i] is not None, row[i]) for i in (2, 1, 3)]

    valid_rows = [row for row in rows if row[0] is not None and row[3] is not None]
    expected = {row[0]: row for row in sorted(valid_rows, key=sort_key)}
    df = create_small_df(spark, rows, "id int, note string, load int, needed string")
    deduped_df = versions.dedupe_latest(
        df.repartition(num_partitions), ["id"], ["load"], ["id", "needed"]
    )
    assert_same_rows(collect_rows(deduped_df), list(expected.values()))


def test_dedupe_with_only_key_columns_matches_distinct(spark):
    df = create_small_df(spark, [(1,), (1,), (None,)], "id int")
    assert_same_rows(
        collect_rows(versions.dedupe_latest(df, ["id"], [])), [(1,), (None,)]
    )


def test_current_versions_rank_valid_rows_by_ingest_time_then_event_time(spark):
    raw_rows = [
        make_txn("later load", FEB, txn_ts="2026-01-20", amount="9"),
        make_txn("later load", MAR, txn_ts="2026-01-10", amount="1"),
        make_txn("later event", txn_ts="2026-01-10", amount="9"),
        make_txn("later event", txn_ts="2026-01-20", amount="2"),
        make_txn("broken later", FEB, amount="3"),
        make_txn("broken later", MAR, amount="n/a"),
        make_txn("never valid", amount=None),
    ]
    typed_df = conform_to_schema(
        make_raw_df(spark, TRANSACTIONS_SOURCE, raw_rows), TRANSACTIONS_SOURCE
    )
    actual = collect_rows(
        versions.get_current_versions(typed_df, TRANSACTIONS_SOURCE), "txn_id", "amount"
    )
    assert dict(actual) == {"later load": 1, "later event": 2, "broken later": 3}


def test_latest_records_do_not_forward_fill_nulls(spark):
    df = create_small_df(spark, [("a", "old", JAN), ("a", None, FEB)], PER_LOAD_SCHEMA)
    assert collect_rows(versions.get_latest_records(df, ["id"], "_ingest_ts")) == [
        ("a", None, FEB)
    ]


def test_scd2_history_creates_version_for_each_change_including_reverts(spark):
    rows = [("a", None, JAN), ("a", None, FEB), ("a", "x", MAR), ("a", None, APR)]
    history_df = versions.build_scd2_history(
        create_small_df(spark, rows, PER_LOAD_SCHEMA), ["id"]
    )
    assert_same_rows(
        collect_rows(history_df, "value", "valid_from", "valid_to", "is_current"),
        [(None, JAN, MAR, False), ("x", MAR, APR, False), (None, APR, None, True)],
    )


def test_snapshots_exclude_rows_ingested_after_as_of_time(spark):
    df = create_small_df(
        spark, [("a", "first", FEB), ("a", "second", APR)], PER_LOAD_SCHEMA
    )
    as_of_timestamps = [ts.replace(tzinfo=UTC) for ts in (JAN, FEB, MAR, APR)]
    actual = collect_rows(
        versions.get_snapshots_as_of(df, ["id"], as_of_timestamps), "as_of", "value"
    )
    assert_same_rows(actual, [(FEB, "first"), (MAR, "first"), (APR, "second")])


def test_trailing_window_lower_bound_is_inclusive(spark):
    window_start = APR - timedelta(days=90)
    timestamps = [APR, window_start, window_start - timedelta.resolution, None]
    df = create_small_df(spark, [(ts,) for ts in timestamps], "at timestamp")
    assert_same_rows(
        collect_rows(filter_trailing_days(df, "at", 90)), [(APR,), (window_start,)]
    )


def test_high_watermark_filter_drops_only_valid_timestamps_before_cutoff(spark):
    retained_rows = [("2026-03-29 02:00:00",), ("soon",), (None,)]
    stale_rows = [("2026-03-29 01:59:59",)]
    raw_df = create_small_df(spark, retained_rows + stale_rows, "at string")
    target_df = create_small_df(spark, [(APR,)], "at timestamp")
    assert_same_rows(
        collect_rows(filter_by_high_watermark(raw_df, target_df, "at", 3)),
        retained_rows,
    )
    assert_same_rows(
        collect_rows(filter_by_high_watermark(raw_df, target_df, "at", 4)),
        retained_rows + stale_rows,
    )
    assert_same_rows(
        collect_rows(filter_by_high_watermark(raw_df, target_df.limit(0), "at", 3)),
        retained_rows + stale_rows,
    )
