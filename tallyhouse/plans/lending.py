"""Lending reports: loan tape, credit score drift, roll rates and delinquency projections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.columns import INGEST_TS
from tallyhouse.frames import create_small_df
from tallyhouse.functions import banking
from tallyhouse.functions.measures import round_percentage, percent, total
from tallyhouse.operators.joins import salted_join, estimate_salt_counts, as_of_join
from tallyhouse.operators.versions import NEXT_LOAD, load_order_window, with_next_load
from tallyhouse.plans.marts import latest_credit_reports

# State assigned to a loan that has no valid row in the next delivery.
GONE_STATE = "Gone"


def join_latest_credit_report(
    loans: DataFrame, credit_bureau: DataFrame, salt_counts: Column | None = None
) -> DataFrame:
    """Left join each loan to its borrower's latest credit report, regardless of origination date.

    Skewed borrower keys are salted; see ``salted_join`` for how salt counts are used.
    """
    reports = latest_credit_reports(credit_bureau)
    return salted_join(
        loans, reports, ["customer_id"], "left", ["loan_id"], salt_counts
    )


def loan_tape(
    loans: DataFrame, credit_bureau: DataFrame, salt_counts: Column | None = None
) -> DataFrame:
    """Return loan-level detail for the loan mart: terms, bucket and latest borrower score."""
    return join_latest_credit_report(loans, credit_bureau, salt_counts).select(
        *("loan_id", "customer_id", "product", "principal", "interest_rate"),
        *("origination_date", "term_months", "outstanding_balance", "days_past_due"),
        banking.delinquency_bucket(F.col("days_past_due")).alias("delinquency_bucket"),
        *("report_date", "credit_score"),
    )


def score_drift(
    loans: DataFrame, credit_bureau: DataFrame, salt_counts: Column | None = None
) -> DataFrame:
    """Compare the borrower's credit score at origination with their latest score, per loan."""
    salt_counts = (
        estimate_salt_counts(loans, ["customer_id"])
        if salt_counts is None
        else salt_counts
    )
    # Undated loans get a sentinel day before all reports, so they survive the join but match none.
    dated_loans = loans.withColumn(
        "day", F.coalesce(F.unix_date("origination_date"), F.lit(-(2**31)))
    )
    reports = credit_bureau.withColumn("day", F.unix_date("report_date"))
    scores = as_of_join(dated_loans, reports, "customer_id", "day", "credit_score")
    origination_score = F.col("value_then")
    latest_score = F.col("value_now")
    return salted_join(
        dated_loans, scores, ["customer_id", "day"], "inner", ["loan_id"], salt_counts
    ).select(
        "loan_id",
        "customer_id",
        "product",
        "outstanding_balance",
        banking.delinquency_bucket(F.col("days_past_due")).alias("delinquency_bucket"),
        origination_score.alias("origination_score"),
        latest_score.alias("latest_score"),
        (latest_score.cast("bigint") - origination_score).alias("score_change"),
    )


def count_bucket_transitions(
    loans_per_load: DataFrame, load_times: Sequence[datetime]
) -> DataFrame:
    """Count loan transitions from each delinquency bucket to each state between consecutive loads.

    ``load_times`` lists every delivery. Loans in the last load have a null ``to_bucket``.
    """
    loans = with_next_load(loans_per_load, load_times)
    next_load = F.col(NEXT_LOAD)
    bucket = banking.delinquency_bucket(F.col("days_past_due"))
    loan_window = load_order_window(["loan_id"])
    in_next_load = F.lead(INGEST_TS).over(loan_window) == next_load
    next_state = F.when(in_next_load, F.lead(bucket).over(loan_window)).when(
        next_load.isNotNull(), GONE_STATE
    )
    transitions = loans.withColumns({"from_bucket": bucket, "to_bucket": next_state})
    return transitions.groupBy("from_bucket", "to_bucket").agg(
        F.count("*").alias("moves"),
        total("outstanding_balance").alias("outstanding_balance"),
    )


def roll_rates(transitions: DataFrame) -> DataFrame:
    """Compute each observed transition's percentage of all transitions from the same bucket.

    ``transitions`` is the output of ``count_bucket_transitions``.
    """
    bucket_total = F.sum("moves").over(Window.partitionBy("from_bucket"))
    observed = transitions.where(F.isnotnull("to_bucket"))
    return observed.withColumn(
        "roll_pct", round_percentage(percent(F.col("moves"), bucket_total), 1)
    )


def delinquency_projection(transitions: DataFrame, periods: int = 12) -> DataFrame:
    """Project current loan counts with a Markov chain built from ``count_bucket_transitions``.

    States with no observed outgoing transitions are absorbing. Spark has already reduced the
    portfolio to at most 35 counts, so the six-state chain is iterated on the driver.
    """
    states = [*banking.BUCKETS, GONE_STATE]
    state_counts, transition_counts = np.zeros(len(states)), np.zeros(
        (len(states), len(states))
    )
    for from_bucket, to_bucket, loan_count in transitions.select(
        "from_bucket", "to_bucket", "moves"
    ).collect():
        if to_bucket is None:
            state_counts[states.index(from_bucket)] = loan_count
        else:
            transition_counts[states.index(from_bucket), states.index(to_bucket)] = (
                loan_count
            )
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = []
    for period in range(periods + 1):
        rows += [
            (period, *pair) for pair in zip(states, state_counts.tolist(), strict=True)
        ]
        state_counts = state_counts @ transition_matrix
    return create_small_df(
        transitions.sparkSession,
        rows,
        "period int, bucket string, expected_loans double",
    )
