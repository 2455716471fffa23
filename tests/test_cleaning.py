"""Tests for text normalization, casting and validation. The malformed values are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse import load_config
from tallyhouse.frames import create_small_df
from tallyhouse.operators import cleaning
from tests.archives import make_txn
from tests.support import assert_same_rows, make_raw_df, collect_rows

CUSTOMERS_SPEC = load_config().source("customers")
TRANSACTIONS_SPEC = load_config().source("transactions")


def test_only_empty_and_all_space_business_values_become_null(spark):
    values = ["", "   ", "\t", "\xa0", " a "]
    df = create_small_df(
        spark, [(value, " ") for value in values], "value string, _note string"
    )
    expected = [None, None, "\t", "\xa0", " a "]
    assert collect_rows(cleaning.blank_to_null(df)) == [
        (value, " ") for value in expected
    ]


def test_text_rules_apply_only_to_configured_columns_and_are_idempotent(spark):
    schema = "customer_id string, first_name string, last_name string, email string, state string"
    df = create_small_df(
        spark, [(" c1 ", " Ada ", "\tLind ", " ÅSA@Bank.example", "ny ")], schema
    )
    cleaned_df = cleaning.apply_text_rules(df, CUSTOMERS_SPEC)
    assert collect_rows(cleaned_df) == [
        (" c1 ", "Ada", "\tLind", "åsa@bank.example", "NY")
    ]
    assert collect_rows(
        cleaning.apply_text_rules(cleaned_df, CUSTOMERS_SPEC)
    ) == collect_rows(cleaned_df)


def test_uppercase_takes_precedence_over_lowercase(spark):
    df = create_small_df(spark, [("Ab",)], "`a.b` string")
    assert collect_rows(cleaning.normalize_case(df, ["a.b"], ["a.b"])) == [("AB",)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("sql_type", "conversions"),
    [
        ("int", {" 7 ": 7, "07": 7, "12.5": None, "12.0": None, "9" * 20: None}),
        (
            "decimal(18,2)",
            {"1.005": Decimal("1.01"), "1e2": 100, "1,000": None, "$5": None},
        ),
        ("decimal(5,2)", {"999.994": Decimal("999.99"), "1000": None}),
        (
            "date",
            {
                "2025-03-14 09:00": date(2025, 3, 14),
                "2025-02-30": None,
                "03/14/2025": None,
            },
        ),
        (
            "timestamp",
            {"2025-05-01T01:30:00+02:00": datetime(2025, 4, 30, 23, 30), "25:61": None},
        ),
        # Spark parses a time zone only if the timestamp includes seconds.
        (
            "timestamp",
            {
                "2025-05-01 01:30": datetime(2025, 5, 1, 1, 30),
                "2025-05-01T01:30Z": None,
            },
        ),
    ],
)
def test_safe_cast_returns_null_for_invalid_values(
    spark, set_conf, ansi, sql_type, conversions
):
    set_conf("spark.sql.ansi.enabled", ansi)
    df = create_small_df(
        spark, [(text, text) for text in conversions], "raw string, typed string"
    )
    assert (
        dict(collect_rows(cleaning.safe_cast(df, {"typed": sql_type}))) == conversions
    )


def test_reject_reason_lists_missing_columns_in_configured_order(spark):
    raw_df = make_raw_df(
        spark,
        TRANSACTIONS_SPEC,
        [make_txn("T1"), make_txn("T2", amount=" ", txn_ts="soon")],
    )
    rejected_df = cleaning.rejected_rows(
        cleaning.conform_to_schema(raw_df, TRANSACTIONS_SPEC),
        TRANSACTIONS_SPEC.required,
    )
    assert collect_rows(rejected_df, "txn_id", "_reject_reason") == [
        ("T2", "missing: txn_ts,amount")
    ]


def test_no_rows_are_rejected_when_no_columns_are_required(spark):
    rejected_df = cleaning.rejected_rows(create_small_df(spark, [(None,)], "a int"), [])
    assert rejected_df.dtypes == [("a", "int"), ("_reject_reason", "string")]
    assert rejected_df.isEmpty()


@given(
    st.lists(st.tuples(*[st.none() | st.integers(0, 1)] * 3), min_size=4, max_size=20)
)
def test_union_of_valid_and_rejected_rows_equals_input(spark, values):
    df = create_small_df(spark, values, "a int, b int, c int")
    valid = collect_rows(cleaning.filter_valid_rows(df, ["a", "b"]))
    rejected = collect_rows(cleaning.rejected_rows(df, ["a", "b"]), "a", "b", "c")
    assert_same_rows(valid, [row for row in values if None not in row[:2]])
    assert_same_rows(valid + rejected, values)


def test_conform_to_schema_ignores_case_and_fills_missing_columns_with_null(spark):
    raw_df = create_small_df(spark, [("x", "T1")], "note string, TXN_ID string")
    typed_df = cleaning.conform_to_schema(raw_df, TRANSACTIONS_SPEC)
    assert typed_df.dtypes == [*TRANSACTIONS_SPEC.columns.items(), ("note", "string")]
    assert collect_rows(typed_df, "txn_id", "amount", "note") == [("T1", None, "x")]
    assert (
        "note"
        not in cleaning.conform_to_schema(
            raw_df, replace(TRANSACTIONS_SPEC, keep_undeclared=False)
        ).columns
    )
