"""End-to-end CLI tests, from file ingestion to query results."""

from __future__ import annotations

import pytest

from tallyhouse.cli import main
from tallyhouse.config import BANK_CONFIG
from tests.archives import FEB, MAR, VALID_CSV_FILES
from tests.support import land, collect_rows, write_file


@pytest.fixture
def tallyhouse(warehouse, capsys):
    """Run a CLI command against the test warehouse, assert its exit status, and return its output."""

    def run_cli(*args: str, status: int = 0) -> str:
        path_args = [
            "--landing",
            warehouse.landing.path,
            "--warehouse",
            warehouse.root.path,
        ]
        assert main([*path_args, *args]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_run_and_query_commands_end_to_end(spark, warehouse, tallyhouse, tmp_path):
    land(warehouse, FEB, **VALID_CSV_FILES)
    assert tallyhouse("run").count("PASS") == 6
    assert "gold.customer_360\tversion 1" in tallyhouse("tables")
    assert "|High " in tallyhouse("sql", "SELECT risk_tier FROM gold.customer_360")
    assert "150.00" in tallyhouse("ask", "SELECT SUM(deposits) FROM customer_360")
    tallyhouse("report", "kpi_tiles", "--output", str(tmp_path / "tiles"))
    assert collect_rows(spark.read.parquet(str(tmp_path / "tiles"))) == [
        (2, 150, 900, 50)
    ]
    tallyhouse("reconcile", "--store", "balanced")
    assert collect_rows(warehouse.read("gold", "balanced"), "difference") == [(0,)] * 7

    land(
        warehouse,
        MAR,
        transactions=VALID_CSV_FILES["transactions"].replace("10.00", "-4"),
    )
    assert "(1): No negative transaction amounts" in tallyhouse("run", status=3)
    assert "10.00" in tallyhouse("report", "monthly_spend")
    tallyhouse("refresh", "daily_transactions_live")
    assert collect_rows(
        spark.table("gold.daily_transactions_live"), "posted_amount"
    ) == [(-4,)]
    assert "10.00" in tallyhouse("report", "monthly_spend")


def test_follow_command_refreshes_mart(warehouse, tallyhouse):
    land(warehouse, FEB, transactions=VALID_CSV_FILES["transactions"])
    tallyhouse("follow", "transactions", "--keep", "daily_transactions_live")
    assert collect_rows(
        warehouse.read("gold", "daily_transactions_live"), "posted_amount"
    ) == [(10,)]
    assert not warehouse.exists("gold", "daily_transactions")
    assert "|1.csv " in tallyhouse("files", "transactions")
    assert "|txn_type " in tallyhouse("columns", "transactions")


def test_history_stores_versions_and_preview_diffs_config_changes(
    warehouse, tallyhouse, tmp_path
):
    land(warehouse, FEB, customers=VALID_CSV_FILES["customers"])
    land(
        warehouse, MAR, customers=VALID_CSV_FILES["customers"].replace("Campus", "PLUS")
    )
    tallyhouse("run", "--stages", "bronze", "silver", "--sources", "customers")

    tallyhouse("history", "customers", "--store", "past")
    history_df = warehouse.read("gold", "past").where("NOT is_current")
    assert collect_rows(history_df, "segment", "valid_from", "valid_to") == [
        ("Campus", FEB, MAR)
    ]

    new_config = BANK_CONFIG.read_text().replace(
        'uppercase = ["state"]', 'uppercase = ["segment"]'
    )
    tallyhouse(
        "preview",
        "customers",
        write_file(tmp_path / "new.toml", new_config),
        "--store",
        "diff",
    )
    changes = collect_rows(
        warehouse.read("gold", "diff"), "record_key", "change", "changed_columns"
    )
    assert changes == [("C1", "changed", "segment")]


def test_replay_does_not_modify_warehouse(tallyhouse, awkward_archive):
    assert "missing: email" in tallyhouse(
        "replay", "quarantine_customers", awkward_archive
    )
    assert tallyhouse("tables") == ""


def test_invalid_request_prints_error_without_traceback(tallyhouse):
    assert "no table gold.customer_360" in tallyhouse("report", "watch_list", status=2)
    assert "no source is named 'cards'" in tallyhouse(
        "run", "--sources", "cards", status=2
    )
