"""Row counts and totals for the tables written by the jobs.

Counts come from committed tables rather than write metrics, so they stay accurate after task
retries and can be queried at any time. Most are served from Parquet metadata.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import INGEST_TS, SOURCE_FILE
from tallyhouse.config import SourceSpec
from tallyhouse.frames import union_with_label, union_all
from tallyhouse.functions.measures import MONEY_TOTAL, total
from tallyhouse.jobs.bronze import get_committed_load_times
from tallyhouse.plans.marts import MARTS
from tallyhouse.storage.warehouse import Warehouse

_MART_AMOUNT_COLUMNS = {
    "customer_360": "total_balance",
    "daily_transactions": "posted_amount",
    "loan_portfolio_risk": "outstanding_balance",
}


def ingest_summary(warehouse: Warehouse) -> DataFrame:
    """Return each source's ``load_type``, ``rows`` in its last load and total ``bronze_rows``."""

    def summarize_source(spec: SourceSpec) -> DataFrame:
        bronze = warehouse.group("bronze", spec.name)
        bronze_df = bronze.tables[spec.name].read()
        return bronze_df.agg(
            F.lit(spec.load_type).alias("load_type"),
            F.count_if(
                F.col(INGEST_TS).isin(get_committed_load_times(bronze)[-1:])
            ).alias("rows"),
            F.count("*").alias("bronze_rows"),
        )

    return union_with_label(
        "source",
        {
            spec.name: summarize_source(spec)
            for spec in warehouse.config.enabled_sources
        },
    )


def refine_summary(warehouse: Warehouse) -> DataFrame:
    """Count each source's bronze rows, valid bronze keys, quarantined rows and silver table rows.

    ``table_rows`` exceeds ``silver_rows`` by the number of keys found only in earlier full loads.
    """

    def summarize_source(spec: SourceSpec) -> DataFrame:
        bronze_df, silver_df, quarantine_df = _source_tables(warehouse, spec).values()
        last_load = get_committed_load_times(warehouse.group("bronze", spec.name))[-1:]
        in_bronze = F.lit(spec.incremental) | F.col(INGEST_TS).isin(last_load)
        flagged_dfs = [
            bronze_df.selectExpr("TRUE AS bronze_rows"),
            silver_df.select(
                in_bronze.alias("silver_rows"), F.lit(True).alias("table_rows")
            ),
            quarantine_df.selectExpr("TRUE AS quarantined"),
        ]
        count_columns = ("bronze_rows", "silver_rows", "quarantined", "table_rows")
        return union_all(flagged_dfs).selectExpr(
            *(f"count_if({name}) AS {name}" for name in count_columns)
        )

    return union_with_label(
        "source",
        {
            spec.name: summarize_source(spec)
            for spec in warehouse.config.enabled_sources
        },
    )


def delivery_summary(warehouse: Warehouse, spec: SourceSpec) -> DataFrame:
    """Return bronze, quarantine and silver row counts and silver amount per payment delivery."""
    bronze_df, silver_df, quarantine_df = _source_tables(warehouse, spec).values()
    flagged_dfs = [
        bronze_df.selectExpr(INGEST_TS, "TRUE AS bronze_rows"),
        quarantine_df.selectExpr(INGEST_TS, "TRUE AS quarantined"),
        silver_df.selectExpr(INGEST_TS, "TRUE AS silver_rows", "amount"),
    ]
    counts = (
        F.count_if(name).alias(name)
        for name in ("bronze_rows", "quarantined", "silver_rows")
    )
    deliveries = union_all(flagged_dfs).groupBy(F.col(INGEST_TS).alias("delivered_at"))
    return deliveries.agg(*counts, total("amount").alias("silver_amount"))


def file_summary(warehouse: Warehouse, spec: SourceSpec) -> DataFrame:
    """Return bronze, quarantine and current silver row counts per source file."""
    layer_dfs = _source_tables(warehouse, spec)
    labeled_df = union_with_label(
        "layer", {layer: df.select(SOURCE_FILE) for layer, df in layer_dfs.items()}
    )
    count_columns = {
        "bronze": "bronze_rows",
        "quarantine": "quarantined",
        "silver": "silver_rows",
    }
    counts = (
        F.count_if(F.col("layer") == layer).alias(name)
        for layer, name in count_columns.items()
    )
    return labeled_df.groupBy(SOURCE_FILE).agg(*counts)


def mart_summary(warehouse: Warehouse) -> DataFrame:
    """Return each published mart's row count and the total of its main amount column."""

    def summarize_mart(mart: str) -> DataFrame:
        amount = total(_MART_AMOUNT_COLUMNS[mart]).cast(MONEY_TOTAL)
        return warehouse.read("gold", mart).agg(
            F.count("*").alias("rows"), amount.alias("total")
        )

    return union_with_label("mart", {mart: summarize_mart(mart) for mart in MARTS})


def run_summary(warehouse: Warehouse, report: DataFrame) -> DataFrame:
    """Return the row count ``n`` of every table a run writes, followed by each check's result."""
    table_dfs = {
        (layer, spec.name): df
        for spec in warehouse.config.enabled_sources
        for layer, df in _source_tables(warehouse, spec).items()
    } | {("gold", mart): warehouse.read("gold", mart) for mart in MARTS}
    count_dfs = (
        df.selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS name",
            "count(*) AS n",
            "'WRITTEN' AS status",
        )
        for (layer, name), df in table_dfs.items()
    )
    check_results_df = report.selectExpr(
        "'check' AS layer", "`check` AS name", "failing_rows AS n", "result AS status"
    )
    return union_all([*count_dfs, check_results_df])


def _source_tables(warehouse: Warehouse, spec: SourceSpec) -> Mapping[str, DataFrame]:
    silver = warehouse.group("silver", spec.name).tables
    return {
        "bronze": warehouse.read("bronze", spec.name),
        "silver": silver[spec.name].read(),
        "quarantine": silver[spec.quarantine_table].read(),
    }
