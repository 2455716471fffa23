"""Business metric definitions shared by reports and ad hoc queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType

from tallyhouse.columns import quoted
from tallyhouse.frames import union_all
from tallyhouse.functions import banking
from tallyhouse.functions.measures import total
from tallyhouse.plans.marts import MARTS
from tallyhouse.storage.warehouse import LayerReader


@dataclass(frozen=True)
class Metric:
    """A metric that sums the SQL expression ``amount`` over mart rows matching ``applies``."""

    name: str
    mart: str
    amount: str
    applies: Callable[[], Column] = lambda: F.lit(True)

    def by(self, mart_df: DataFrame, *dimensions: Column | str) -> DataFrame:
        """Aggregate the metric by ``dimensions``, omitting groups with no matching rows."""
        grouped = mart_df.where(self.applies()).groupBy(*dimensions)
        return grouped.agg(F.sum(F.expr(self.amount)).alias(self.name))

    def per_row(self) -> Column:
        """Return each row's contribution to the metric, defaulting to zero."""
        return F.coalesce(F.when(self.applies(), F.expr(self.amount)), F.lit(0)).alias(
            self.name
        )


DEPOSITS = Metric("deposits", "customer_360", "total_balance")
# Unlike the KPI tile of the same name, this includes loans with no matching customer.
LOAN_BOOK = Metric("loan_book", "loan_portfolio_risk", "outstanding_balance")
DELINQUENT_BALANCE = Metric(
    "delinquent_balance",
    "loan_portfolio_risk",
    "outstanding_balance",
    banking.is_delinquent,
)
HIGH_RISK_CUSTOMERS = Metric(
    "high_risk_customers", "customer_360", "1", banking.is_high_risk
)
SPEND = Metric("spend", "daily_transactions", "posted_amount", banking.is_debit)

METRICS = (DEPOSITS, LOAN_BOOK, DELINQUENT_BALANCE, HIGH_RISK_CUSTOMERS, SPEND)


def _metric_columns(mart: str) -> list[Column]:
    return [metric.per_row() for metric in METRICS if metric.mart == mart]


def business_metrics(layers: LayerReader) -> DataFrame:
    """Return a single row with the bank-wide total of each metric."""
    df = union_all(
        layers.read("gold", mart).select(*_metric_columns(mart)) for mart in MARTS
    )
    return df.agg(*(total(metric.name).alias(metric.name) for metric in METRICS))


def ask(layers: LayerReader, query: str, **parameters: object) -> DataFrame:
    """Run a SQL query against the three marts, referenced by their unqualified names.

    Each mart gets an extra column per metric, so ``SUM(spend)`` or ``SUM(delinquent_balance)``
    has the same definition in every query, regardless of grouping. ``parameters`` are bound to
    the query's ``:name`` markers. Existing views in the session are not modified.
    """
    marts = {
        mart: layers.read("gold", mart).select("*", *_metric_columns(mart))
        for mart in MARTS
    }
    ctes = ", ".join(f"{mart} AS (SELECT * FROM {{{mart}}})" for mart in MARTS)
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    return layers.spark.sql(
        f"WITH {ctes} (\n{escaped_query}\n)", args=parameters, **marts
    )


def round_for_display(df: DataFrame) -> DataFrame:
    """Round fractional columns to two decimal places, or one if the name ends in ``_pct``."""
    rounded_columns = {}
    for field in df.schema:
        scale = 1 if field.name.endswith("_pct") else 2
        fits_scale = (
            isinstance(field.dataType, DecimalType) and field.dataType.scale <= scale
        )
        if isinstance(field.dataType, FractionalType) and not fits_scale:
            rounded_columns[field.name] = F.round(quoted(field.name), scale)
    return df.withColumns(rounded_columns)
