"""Data quality checks and diagnostic reports for investigating failures."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import INGEST_TS
from tallyhouse.config import Config, SourceSpec
from tallyhouse.frames import record_key, union_with_label, union_all
from tallyhouse.functions import banking
from tallyhouse.functions.measures import MONEY_TOTAL, conditional_sum, total
from tallyhouse.operators import checks
from tallyhouse.operators.cleaning import conform_to_schema, is_valid
from tallyhouse.operators.joins import salted_join
from tallyhouse.storage.warehouse import LayerReader

# Built-in checks. Reports and alerts refer to them by these names.
BANK_CHECKS = (
    checks.check_unique(
        "Silver customers have unique IDs", "silver.customers", "customer_id"
    ),
    checks.check_unique(
        "Silver transactions have unique IDs", "silver.transactions", "txn_id"
    ),
    checks.check_references(
        "Every account belongs to a known customer",
        child="silver.accounts",
        parent="silver.customers",
        key="customer_id",
    ),
    checks.check_non_negative(
        "No negative transaction amounts", "silver.transactions", "amount"
    ),
    checks.check_range(
        "Credit scores between 300 and 850",
        "silver.credit_bureau",
        "credit_score",
        banking.LOWEST_SCORE,
        banking.HIGHEST_SCORE,
    ),
    checks.check_row_parity(
        "Gold customer_360 matches Silver customer count",
        "gold.customer_360",
        "silver.customers",
    ),
)

# Maps each child table to its parent table and join key.
FOREIGN_KEYS = {
    "accounts": ("customers", "customer_id"),
    "loans": ("customers", "customer_id"),
    "credit_bureau": ("customers", "customer_id"),
    "transactions": ("accounts", "account_id"),
}


def get_quality_checks(config: Config) -> list[checks.Check]:
    """Return the built-in checks followed by the configured SQL checks."""
    return [
        *BANK_CHECKS,
        *(checks.check_sql(*entry) for entry in config.checks.items()),
    ]


def orphan_rows(
    child: DataFrame,
    primary_key: Sequence[str],
    parent: DataFrame,
    fk_col: str,
    salts: Column | None = None,
) -> DataFrame:
    """Return the ``record_key`` and missing ID of child rows with no parent match on ``fk_col``."""
    keys = child.select(record_key(primary_key), fk_col)
    orphans = salted_join(
        keys, parent.select(fk_col), [fk_col], "left_anti", ["record_key"], salts
    )
    return orphans.select("record_key", F.col(fk_col).alias("missing_id"))


def orphan_causes(
    child_dfs: Iterable[DataFrame], raw_parent_df: DataFrame, parent_spec: SourceSpec
) -> DataFrame:
    """Classify each foreign key in ``child_dfs`` that is missing from the parent's silver table.

    The ``cause`` is ``quarantined`` if the parent row was delivered but never passed validation.
    Otherwise it is ``misspelt`` if a valid ID (``suggested_id``) differs only in case or
    surrounding spaces, and ``never delivered`` if none does. Both sides are aggregated to one row
    per ID before joining.
    """
    (join_key,) = parent_spec.primary_key
    child_groups = union_all(df.select(join_key) for df in child_dfs).groupBy(join_key)
    parent_ids = (
        conform_to_schema(raw_parent_df, parent_spec)
        .groupBy(join_key)
        .agg(F.bool_or(is_valid(parent_spec.required_columns)).alias("known"))
    )
    is_known = F.col("known")
    norm_id = F.upper(F.trim(join_key)).alias("spelling")
    lookup = (
        parent_ids.where(is_known)
        .groupBy(norm_id)
        .agg(F.min(join_key).alias("suggested_id"))
    )
    cause = (
        F.when(is_known.isNotNull(), "quarantined")
        .when(F.isnotnull("suggested_id"), "misspelt")
        .otherwise("never delivered")
    )
    return (
        child_groups.agg(F.count("*").alias("orphans"))
        .join(parent_ids, join_key, "left")
        .where(~is_known.eqNullSafe(True))
        .select(F.col(join_key).alias("missing_id"), "orphans", is_known, norm_id)
        .join(lookup, "spelling", "left")
        .select("missing_id", "orphans", cause.alias("cause"), "suggested_id")
    )


def out_of_range_rows(transactions: DataFrame, credit_bureau: DataFrame) -> DataFrame:
    """Return negative amounts and out-of-range credit scores with their ingestion timestamps."""

    def find_invalid(
        df: DataFrame, key: Sequence[str], column: str, in_range: Column
    ) -> DataFrame:
        value = F.col(column).cast("decimal(18,2)").alias("value")
        column_name = F.lit(column).alias("column_name")
        return df.where(~in_range).select(
            record_key(key), column_name, value, INGEST_TS
        )

    valid_score = F.col("credit_score").between(
        banking.LOWEST_SCORE, banking.HIGHEST_SCORE
    )
    report_key = ["customer_id", "report_date"]
    return union_with_label(
        "source",
        {
            "transactions": find_invalid(
                transactions, ["txn_id"], "amount", F.col("amount") >= 0
            ),
            "credit_bureau": find_invalid(
                credit_bureau, report_key, "credit_score", valid_score
            ),
        },
    )


def mart_reconciliation(layers: LayerReader) -> DataFrame:
    """Reconcile counts and monetary totals between silver and gold, scanning each table once.

    Only ``deposits`` and ``customer_loans`` should differ, by balances with no matching customer.
    """

    def aggregate_measures(
        layer: str, table: str, measures: Mapping[str, Column]
    ) -> DataFrame:
        agg_exprs = (
            expr.cast(MONEY_TOTAL).alias(name) for name, expr in measures.items()
        )
        totals_df = layers.read(layer, table).agg(*agg_exprs)
        return totals_df.unpivot([], list(measures), "measure", f"{layer}_value")

    row_count = F.count("*")
    outstanding = total("outstanding_balance")
    posted_amount = conditional_sum(banking.is_posted(), "amount")
    silver_measures = {
        "customers": {"customers": row_count},
        "accounts": {"deposits": total("balance")},
        "transactions": {"transactions": row_count, "posted_amount": posted_amount},
        "loans": {
            "customer_loans": outstanding,
            "loans": row_count,
            "loan_book": outstanding,
        },
    }
    gold_measures = {
        "customer_360": {
            "customers": row_count,
            "deposits": total("total_balance"),
            "customer_loans": total("loan_outstanding"),
        },
        "daily_transactions": {
            "transactions": total("txn_count"),
            "posted_amount": total("posted_amount"),
        },
        "loan_portfolio_risk": {"loans": total("loans"), "loan_book": outstanding},
    }
    combined_df = union_all(
        aggregate_measures(layer, table, measures)
        for layer, tables in (("silver", silver_measures), ("gold", gold_measures))
        for table, measures in tables.items()
    )
    silver_value = F.max("silver_value")
    gold_value = F.max("gold_value")
    return combined_df.groupBy("measure").agg(
        silver_value.alias("silver_value"),
        gold_value.alias("gold_value"),
        (silver_value - gold_value).cast(MONEY_TOTAL).alias("difference"),
    )
