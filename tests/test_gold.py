"""Tests for gold marts: edge cases, quality-gated publishing and incremental refresh."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from tallyhouse import QualityError, Warehouse, run
from tallyhouse.jobs import refresh
from tallyhouse.jobs.silver import refine_source, upsert_rows
from tallyhouse.plans import dashboard, metrics, questions
from tallyhouse.queries.view import ArchiveView
from tests.archives import APR, FEB, JAN, MAR, VALID_CSV_FILES, make_txn, write_archive
from tests.support import assert_same_rows, land, make_raw_df, collect_rows


def make_customer(customer_id: str) -> dict:
    return {
        "customer_id": customer_id,
        "email": "someone@bank.example",
        "delivered_at": JAN,
    }


def make_account(account_id: str, customer_id: str) -> dict:
    return {"account_id": account_id, "customer_id": customer_id, "delivered_at": JAN}


def make_loan(
    loan_id: str,
    customer_id: str,
    days_past_due: str | None,
    delivered_at: datetime = JAN,
) -> dict:
    fields = {
        "product": "Auto",
        "outstanding_balance": "100",
        "days_past_due": days_past_due,
    }
    return {
        "loan_id": loan_id,
        "customer_id": customer_id,
        **fields,
        "delivered_at": delivered_at,
    }


def report(
    customer_id: str, report_date: str, score: str, delivered_at: datetime = JAN
) -> dict:
    fields = {
        "customer_id": customer_id,
        "report_date": report_date,
        "credit_score": score,
    }
    return {**fields, "delivered_at": delivered_at}


def upsert(warehouse: Warehouse, **sources: list[dict]) -> None:
    for name, rows in sources.items():
        spec = warehouse.config.source(name)
        upsert_rows(warehouse, spec, make_raw_df(warehouse.spark, spec, rows))


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory) -> ArchiveView:
    archive = write_archive(
        tmp_path_factory.mktemp("edges"),
        customers=[make_customer("C1"), make_customer("C2")],
        accounts=[make_account("A1", "C1")],
        transactions=[
            make_txn(
                "anchor",
                account_id="unknown",
                txn_ts="2026-04-01 12:00:00",
                status="declined",
            ),
            make_txn("on the edge", txn_ts="2026-01-01 12:00:00"),
            make_txn("too old", txn_ts="2026-01-01 11:59:59"),
            make_txn("salary", txn_ts="2026-02-01", txn_type="credit", channel="ach"),
            make_txn("last year", txn_ts="2025-02-01", channel="atm", status="pending"),
        ],
        loans=[make_loan("L1", "C1", None), make_loan("L2", "unknown", "0")],
    )
    return ArchiveView(spark, archive)


def test_activity_window_ends_at_latest_transaction_of_any_kind(bank):
    columns = (
        "customer_id",
        "txn_count_90d",
        "spend_90d",
        "last_txn_ts",
        "credit_score",
    )
    expected = [("C1", 2, 10, datetime(2026, 2, 1), None), ("C2", 0, 0, None, None)]
    assert_same_rows(collect_rows(bank.gold("customer_360"), *columns), expected)


def test_null_days_past_due_maps_to_worst_loan_bucket_but_zero_for_customer(bank):
    buckets = collect_rows(
        bank.gold("loan_portfolio_risk"), "delinquency_bucket", "loans"
    )
    assert dict(buckets) == {"1. Current": 1, "5. 90+ DPD": 1}
    assert (
        collect_rows(bank.gold("customer_360"), "max_days_past_due", "risk_tier")
        == [(0, "Low")] * 2
    )


def test_avg_ticket_is_null_when_all_transactions_are_declined(bank):
    day_df = bank.gold("daily_transactions").where("txn_date = '2026-04-01'")
    assert collect_rows(day_df, "posted_amount", "avg_ticket", "decline_rate_pct") == [
        (0, None, 100)
    ]


def test_only_loan_book_metric_includes_unknown_borrowers(bank):
    assert collect_rows(
        dashboard.kpi_tiles(bank.gold("customer_360")), "loan_book"
    ) == [(100,)]
    assert collect_rows(metrics.LOAN_BOOK.by(bank.gold("loan_portfolio_risk"))) == [
        (200,)
    ]


def test_worst_decline_channel_accepts_earlier_year(bank):
    worst_channel_df = questions.worst_decline_channel(
        bank.gold("daily_transactions"), 2025
    )
    assert collect_rows(worst_channel_df) == [(2025, "atm", 1, 0)]


def test_metric_query_supports_parameters_braces_and_comments(bank):
    query = """
        SELECT '{all}' AS scope, SUM(spend) / 3 AS third, 100 / 3 AS third_pct
        FROM daily_transactions WHERE channel = :channel -- posted debits only
    """
    ((scope, *values),) = collect_rows(
        metrics.round_for_display(metrics.ask(bank, query, channel="card"))
    )
    assert (scope, *map(str, values)) == ("{all}", "6.67", "33.3")


def test_last_valid_marts_stay_published_until_bad_load_is_fixed(warehouse):
    def read_spend() -> list[tuple]:
        return collect_rows(
            metrics.SPEND.by(warehouse.read("gold", "daily_transactions"))
        )

    transactions_csv = VALID_CSV_FILES["transactions"]
    accounts_csv = VALID_CSV_FILES["accounts"]
    land(warehouse, FEB, **VALID_CSV_FILES)
    assert collect_rows(run(warehouse), "result") == [("PASS",)] * 6

    land(
        warehouse,
        MAR,
        transactions=transactions_csv.replace("10.00", "-1"),
        accounts=accounts_csv + "A9,C9",
    )
    with pytest.raises(
        QualityError, match="known customer; No negative transaction amounts$"
    ):
        run(warehouse)
    assert read_spend() == [(10,)]

    land(
        warehouse,
        APR,
        transactions=transactions_csv.replace("10.00", "11"),
        accounts=accounts_csv + "A9,C1",
    )
    run(warehouse)
    assert read_spend() == [(11,)]


def test_configured_checks_run_on_marts_before_publishing(spark, warehouse):
    custom_checks = {
        "Nobody is late": "SELECT count_if(max_days_past_due > 0) FROM {gold.customer_360}"
    }
    warehouse = Warehouse(spark, replace(warehouse.config, checks=custom_checks))
    land(warehouse, FEB, **VALID_CSV_FILES)
    with pytest.raises(QualityError, match=r"\(1\): Nobody is late"):
        run(warehouse)
    assert not warehouse.exists("gold", "customer_360")


def test_run_rejects_unknown_stage(warehouse):
    with pytest.raises(ValueError, match="platinum"):
        run(warehouse, ["platinum"])


def test_daily_refresh_updates_only_affected_dates_and_drops_empty_dates(warehouse):
    txn_dates = {
        "left alone": "2026-01-01",
        "resent": "2026-01-02",
        "moved": "2025-12-03",
    }
    upsert(
        warehouse,
        transactions=[
            make_txn(txn_id, txn_ts=day) for txn_id, day in txn_dates.items()
        ],
    )
    refresh.refresh_daily_transactions(warehouse, FEB)
    upsert(warehouse, transactions=[make_txn("resent", MAR, txn_ts="2026-01-02")])
    upsert(warehouse, transactions=[make_txn("moved", MAR, txn_ts="2026-02-04")])
    for now in (MAR, APR):
        refresh.refresh_daily_transactions(warehouse, now)
    mart_df = warehouse.read("gold", "daily_transactions_live")
    assert_same_rows(
        collect_rows(mart_df, "txn_date", "txn_count", "_gold_updated_ts"),
        [
            (date(2026, 1, 1), 1, FEB),
            (date(2026, 1, 2), 1, MAR),
            (date(2026, 2, 4), 1, MAR),
        ],
    )


def test_refresh_propagates_deletes_from_silver_rebuild(warehouse):
    def refresh_and_count_rows() -> tuple:
        for job in refresh.REFRESHES.values():
            job(warehouse)
        daily_df, activity_df, tiers_df = (
            warehouse.read("gold", name) for name in refresh.REFRESHES
        )
        return (
            daily_df.count(),
            activity_df.count(),
            tiers_df.where("risk_tier = 'High'").count(),
        )

    land(warehouse, FEB, **VALID_CSV_FILES)
    run(warehouse, ["bronze", "silver"])
    assert refresh_and_count_rows() == (1, 1, 1)
    for name in ("transactions", "loans"):
        stricter_spec = replace(warehouse.config.source(name), required=["currency"])
        refine_source(warehouse, stricter_spec, rebuild=True)
    assert refresh_and_count_rows() == (0, 0, 0)


def test_activity_window_moves_forward_and_backward(warehouse):
    def upsert_and_get_active_customers(transaction: dict) -> list[tuple]:
        upsert(warehouse, transactions=[transaction])
        refresh.refresh_customer_activity(warehouse)
        return sorted(
            collect_rows(warehouse.read("gold", "customer_activity"), "customer_id")
        )

    upsert(warehouse, accounts=[make_account("A1", "C1"), make_account("A2", "C2")])
    assert upsert_and_get_active_customers(make_txn("T1", JAN)) == [("C1",)]
    assert upsert_and_get_active_customers(
        make_txn("T2", FEB, account_id="A2", txn_ts="2062-01-20")
    ) == [("C2",)]
    assert upsert_and_get_active_customers(
        make_txn("T2", MAR, account_id="A2", txn_ts="2026-01-20")
    ) == [("C1",), ("C2",)]


def test_activity_refresh_aggregates_only_new_parts_and_applies_exact_window_start(
    warehouse,
):
    def upsert_and_refresh(*transactions: dict):
        upsert(warehouse, transactions=list(transactions))
        refresh.refresh_customer_activity(warehouse)
        activity_df = warehouse.read("gold", "customer_activity")
        return (
            collect_rows(activity_df, "txn_count_90d"),
            warehouse.tables("gold")["account_days"],
        )

    upsert(warehouse, accounts=[make_account("A1", "C1")])
    timestamps = ["2026-01-01 11:59:59", "2026-01-01 12:00:00", "2026-01-02 00:00:00"]
    counts, before = upsert_and_refresh(
        *(make_txn(ts, JAN, txn_ts=ts) for ts in timestamps)
    )
    assert counts == [(3,)]
    counts, after = upsert_and_refresh(
        make_txn("anchor", APR, txn_ts="2026-04-01 12:00:00", status="declined")
    )
    assert counts == [(2,)]
    assert not (before - after).parts
    assert collect_rows((after - before).read(), "txn_date", "txn_count") == [
        (date(2026, 4, 1), 0)
    ]


def test_refresh_both_raises_and_lowers_risk_tiers(warehouse):
    def refresh_and_get_tiers() -> dict[str, str]:
        refresh.refresh_risk_tiers(warehouse)
        return dict(
            collect_rows(
                warehouse.read("gold", "risk_tiers"), "customer_id", "risk_tier"
            )
        )

    upsert(
        warehouse,
        customers=[make_customer("C1"), make_customer("C2"), make_customer("C3")],
        loans=[make_loan("L1", "C1", "95")],
        credit_bureau=[report("C3", "2025-12-31", "600")],
    )
    assert refresh_and_get_tiers() == {"C1": "High", "C2": "Low", "C3": "Medium"}
    late_report = report("C3", "2025-06-30", "400", FEB)
    upsert(
        warehouse, loans=[make_loan("L1", "C2", "35", FEB)], credit_bureau=[late_report]
    )
    assert refresh_and_get_tiers() == {"C1": "Low", "C2": "Medium", "C3": "Medium"}


def test_risk_tier_refresh_detects_change_with_same_update_timestamp(spark, warehouse):
    upsert(warehouse, customers=[make_customer("C1")], credit_bureau=[])
    spec = warehouse.config.source("loans")
    for days_past_due, delivered_at, expected_tier in [
        ("0", JAN, "Low"),
        ("120", FEB, "High"),
    ]:
        upsert_rows(
            warehouse,
            spec,
            make_raw_df(
                spark, spec, [make_loan("L1", "C1", days_past_due, delivered_at)]
            ),
            now=APR,
        )
        refresh.refresh_risk_tiers(warehouse)
        assert collect_rows(warehouse.read("gold", "risk_tiers"), "risk_tier") == [
            (expected_tier,)
        ]
