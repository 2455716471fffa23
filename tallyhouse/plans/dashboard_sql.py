"""SQL versions of the dashboard tiles, for clients that access gold tables only by name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.frames import union_with_label
from tallyhouse.functions.measures import MONEY_TOTAL


class Tile(NamedTuple):
    """A tile's label columns and its SQL statement, with ``{gold}`` as the schema placeholder."""

    labels: tuple[str, ...]
    statement: str


TILES = {
    "kpi_tiles": Tile(
        (),
        """
        FROM {gold}.customer_360
        |> AGGREGATE count(*) AS customers, sum(total_balance) AS total_deposits,
                     sum(loan_outstanding) AS loan_book, count_if(risk_tier = 'High') AS risky
        |> EXTEND try_divide(risky::DECIMAL(20, 0), customers) AS share
        |> EXTEND round(100 * round(share, 5), 1) AS high_risk_pct
        |> DROP risky, share
        """,
    ),
    "monthly_spend": Tile(
        ("month", "channel"),
        """
        FROM {gold}.daily_transactions
        |> WHERE txn_type = 'debit'
        |> AGGREGATE sum(posted_amount) AS spend GROUP BY trunc(txn_date, 'MM') AS month, channel
        |> ORDER BY month, channel
        """,
    ),
    "decline_rate_by_channel": Tile(
        ("channel",),
        """
        FROM {gold}.daily_transactions
        |> AGGREGATE sum(txn_count) AS transactions, sum(txn_count * decline_rate_pct) AS weighted
           GROUP BY channel
        |> EXTEND round(round(weighted / transactions, 6), 2) AS decline_rate_pct
        |> DROP weighted
        |> ORDER BY decline_rate_pct DESC, channel
        """,
    ),
    "loan_exposure": Tile(
        ("product", "delinquency_bucket"),
        """
        FROM {gold}.loan_portfolio_risk
        |> SELECT product, delinquency_bucket, loans, outstanding_balance, avg_credit_score
        |> ORDER BY product, delinquency_bucket
        """,
    ),
    "risk_by_segment": Tile(
        ("segment", "risk_tier"),
        """
        FROM {gold}.customer_360
        |> AGGREGATE count(*) AS customers, round(avg(credit_score)) AS avg_credit_score
           GROUP BY segment, risk_tier
        |> ORDER BY segment, risk_tier
        """,
    ),
    "watch_list": Tile(
        ("customer_id",),
        """
        FROM {gold}.customer_360
        |> WHERE risk_tier = 'High'
        |> ORDER BY loan_outstanding DESC, customer_id
        |> LIMIT 20
        |> SELECT customer_id, first_name, last_name, segment,
                  credit_score, loan_outstanding, max_days_past_due
        """,
    ),
}


def read_dashboard(spark: SparkSession, gold_schema: str = "gold") -> DataFrame:
    """Run every tile query and union the results in long format.

    The output columns are ``tile``, ``label_1``, ``label_2``, ``measure`` and ``value``.
    """

    def query_tile(tile: Tile) -> DataFrame:
        tile_df = spark.sql(tile.statement.format(gold=gold_schema))
        padded_labels = [*map(F.col, tile.labels), F.lit(None), F.lit(None)]
        labels = {f"label_{n}": padded_labels[n - 1].cast("string") for n in (1, 2)}
        numeric_cols = [
            c.name for c in tile_df.schema if isinstance(c.dataType, NumericType)
        ]
        normalized_df = tile_df.withColumns(
            labels | {n: F.col(n).cast(MONEY_TOTAL) for n in numeric_cols}
        )
        return normalized_df.unpivot(list(labels), numeric_cols, "measure", "value")

    return union_with_label(
        "tile", {name: query_tile(tile) for name, tile in TILES.items()}
    )
