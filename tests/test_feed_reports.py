"""Tests comparing source feed reports with hand-computed expected rows."""

from __future__ import annotations

import pytest

from tallyhouse.plans.lending import GONE_STATE
from tallyhouse.queries import analytics, quality
from tests.archives import FEB, JAN, MAR, make_txn, write_archive
from tests.support import assert_same_rows, collect_rows


def make_delivery_rows(columns: str, **deliveries: list[tuple]) -> list[dict]:
    delivery_times = {"jan": JAN, "feb": FEB, "mar": MAR}
    return [
        {
            **dict(zip(columns.split(), values, strict=True)),
            "delivered_at": delivery_times[month],
        }
        for month, rows in deliveries.items()
        for values in rows
    ]


@pytest.fixture(scope="module")
def bank(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("feeds"),
        customers=make_delivery_rows(
            "customer_id email",
            jan=[("C1", "a"), ("C2", "b"), ("C3", "c"), ("C4", "d")],
            feb=[("C1", " A "), ("C2", "new"), ("C3", ""), ("C5", "e"), ("C6", None)],
        ),
        accounts=make_delivery_rows(
            "account_id customer_id balance",
            jan=[("A1", "C1", "100")],
            feb=[("A1", "C1", "n/a"), ("A2", " c1", "5")],
            mar=[
                ("A1", "C1", "75"),
                ("A2", " c1", "5"),
                ("A3", "C6", "0"),
                ("A4", "C9", "0"),
            ],
        ),
        transactions=[
            make_txn("T1", JAN, txn_ts="2025-12-20"),
            make_txn("T2", JAN, txn_ts="2025-12-30"),
            make_txn("T1", FEB, txn_ts="2025-12-20"),
            make_txn("T2", FEB, txn_ts=str(JAN)),
            make_txn("T3", FEB, txn_ts="2025-12-25"),
            make_txn("T4", FEB, txn_ts="2026-02-10", txn_type="credit", amount="4"),
            make_txn("T5", MAR, txn_ts=str(MAR)),
            make_txn("T6", MAR, txn_ts="2026-02-11T01:30Z"),
        ],
        loans=make_delivery_rows(
            "loan_id customer_id days_past_due",
            jan=[("L1", "C1", "0"), ("L2", "C1", "0"), ("L3", "C9", "95")],
            feb=[("L1", "C1", "0"), ("L2", "C1", "30")],
        ),
    )


def test_late_arrivals(spark, bank):
    expected = [(JAN, 2, 0, 0, 0, None), (FEB, 2, 1, 1, 1, 5), (MAR, 1, 0, 0, 0, None)]
    assert_same_rows(collect_rows(quality.late_arrivals(spark, bank)), expected)


def test_stale_keys(spark, bank):
    expected = [
        ("customers", "C3", JAN, "rejected"),
        ("customers", "C4", JAN, "absent"),
        ("loans", "L3", JAN, "absent"),
    ]
    assert_same_rows(collect_rows(quality.stale_keys(spark, bank)), expected)


def test_unresolved_rejects_include_zoned_timestamp_without_seconds(spark, bank):
    expected = [
        ("customers", "C3", 1, FEB, JAN),
        ("customers", "C6", 1, FEB, None),
        ("transactions", "T6", 1, MAR, None),
    ]
    assert_same_rows(collect_rows(quality.unresolved_rejects(spark, bank)), expected)


def test_snapshot_changes(spark, bank):
    changes_df = (
        quality.snapshot_changes(spark, bank)
        .where("source = 'customers'")
        .drop("source")
    )
    assert_same_rows(collect_rows(changes_df), [(JAN, 4, 0, 0, 0), (FEB, 1, 1, 1, 2)])


def test_orphan_causes(spark, bank):
    expected = [
        ("customers", " c1", 1, "misspelt", "C1"),
        ("customers", "C6", 1, "quarantined", None),
        ("customers", "C9", 2, "never delivered", None),
    ]
    assert_same_rows(collect_rows(quality.orphan_causes(spark, bank)), expected)


def test_loan_roll_rates(spark, bank):
    expected = [
        ("1. Current", "1. Current", 1),
        ("1. Current", "3. 30-59 DPD", 1),
        ("5. 90+ DPD", GONE_STATE, 1),
    ]
    roll_rates_df = analytics.loan_roll_rates(spark, bank)
    assert_same_rows(
        collect_rows(roll_rates_df, "from_bucket", "to_bucket", "moves"), expected
    )


def test_reconciliation_spans_snapshot_with_null_balance(spark, bank):
    expected = [("A1", JAN, MAR, 100, 75, 2, -6, -19), ("A2", FEB, MAR, 5, 5, 0, 0, 0)]
    assert_same_rows(
        collect_rows(analytics.account_balance_reconciliation(spark, bank)), expected
    )
