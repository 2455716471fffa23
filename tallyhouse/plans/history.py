"""Point-in-time views of the customer mart. Inputs come from ``versions.get_snapshots_as_of``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import create_time_spine
from tallyhouse.operators.joins import left_join_all
from tallyhouse.operators.versions import AS_OF
from tallyhouse.plans.dashboard import kpi_tiles
from tallyhouse.plans.marts import account_summary, risk_profile

_SNAPSHOT_KEYS = (AS_OF, "customer_id")


def kpi_history(
    customers: DataFrame,
    accounts: DataFrame,
    credit_bureau: DataFrame,
    loans: DataFrame,
    as_of_times: Sequence[datetime],
) -> DataFrame:
    """Compute the headline KPIs at each as-of time, including times with no customers."""
    risk_profiles = risk_profile(customers, credit_bureau, loans, _SNAPSHOT_KEYS)
    profiles = left_join_all(
        risk_profiles, [account_summary(accounts, _SNAPSHOT_KEYS)], _SNAPSHOT_KEYS
    )
    kpis = kpi_tiles(profiles.fillna(0, ["total_balance"]), by=[AS_OF])
    time_spine = create_time_spine(customers.sparkSession, AS_OF, as_of_times)
    return time_spine.join(kpis, AS_OF, "left").fillna(0, ["customers"])


def tier_migration(
    customers: DataFrame,
    credit_bureau: DataFrame,
    loans: DataFrame,
    end_time: datetime | None,
) -> DataFrame:
    """Aggregate customer count and exposure by risk tier transition between two snapshots.

    ``end_time`` identifies the second snapshot, which supplies the exposure. Customers missing
    from the first snapshot have a ``from_tier`` of ``New``.
    """
    is_end_snapshot = F.col(AS_OF) == F.lit(end_time)
    tier = F.col("risk_tier")
    per_customer = (
        risk_profile(customers, credit_bureau, loans, _SNAPSHOT_KEYS)
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.max(F.when(~is_end_snapshot, tier)), F.lit("New")).alias(
                "from_tier"
            ),
            F.max(F.when(is_end_snapshot, tier)).alias("to_tier"),
            F.max(F.when(is_end_snapshot, F.col("loan_outstanding"))).alias("owed"),
        )
    )
    return per_customer.groupBy("from_tier", "to_tier").agg(
        F.count("*").alias("customers"), F.sum("owed").alias("loan_outstanding")
    )
