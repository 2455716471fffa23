"""Tests that SQL views reflect every commit without a manual refresh."""

from __future__ import annotations

from tallyhouse import run
from tallyhouse.queries import sql
from tests.archives import FEB, MAR, VALID_CSV_FILES
from tests.support import land, collect_rows


def test_run_refreshes_views_in_every_layer(spark, warehouse):
    query = """
        SELECT (SELECT count(*) FROM bronze.transactions),
               (SELECT count(*) FROM silver.transactions_quarantine),
               (SELECT sum(amount) FROM silver.transactions),
               (SELECT sum(spend_90d) FROM gold.customer_360)
    """
    land(warehouse, FEB, **VALID_CSV_FILES)
    run(warehouse)
    reader_session = spark.newSession()
    assert collect_rows(reader_session.sql(query)) == [(1, 0, 10, 10)]
    land(
        warehouse,
        MAR,
        transactions=VALID_CSV_FILES["transactions"].replace("10.00", "11") + "T2",
    )
    run(warehouse)
    assert collect_rows(reader_session.sql(query)) == [(3, 1, 11, 11)]


def test_view_exposes_new_column_before_it_is_populated(spark, warehouse):
    group = warehouse.group("gold", "numbers")
    empty_evolved_table = group.write(
        spark.range(1).selectExpr("id", "'a' AS name")
    ).only([])
    group.commit({"numbers": group.write(spark.range(1)) + empty_evolved_table})
    assert collect_rows(spark.table("gold.numbers")) == [(0, None)]
