"""String normalisation, type casting and validation of raw data.

None of these steps shuffle, and Spark collapses them into a single projection on the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.columns import LINEAGE, REJECT_REASON, business_columns, quoted
from tallyhouse.config import SourceSpec

_NULL_IF_BLANK_SQL = "CASE WHEN trim({0}) <> '' THEN {0} END"


def _apply_sql_templates(df: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, where ``{0}`` is a placeholder for the column."""
    exprs = {
        name: F.expr(template.format(quoted(name)))
        for name, template in templates.items()
    }
    return df.withColumns(exprs) if exprs else df


def null_if_blank(name: str) -> Column:
    """Return the string column with empty or space-only (U+0020) values replaced by null."""
    return F.expr(_NULL_IF_BLANK_SQL.format(quoted(name)))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace blank strings in business columns with null, without trimming other values."""
    types = dict(df.dtypes)
    string_columns = [name for name in business_columns(df) if types[name] == "string"]
    return _apply_sql_templates(df, dict.fromkeys(string_columns, _NULL_IF_BLANK_SQL))


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces, preserving tabs and non-breaking spaces."""
    return _apply_sql_templates(df, dict.fromkeys(columns, "trim({0})"))


def normalize_case(
    df: DataFrame, lower: Iterable[str], upper: Iterable[str]
) -> DataFrame:
    """Convert case using Unicode rules. A column in both lists is uppercased."""
    lowercased_df = _apply_sql_templates(df, dict.fromkeys(lower, "lower({0})"))
    return _apply_sql_templates(lowercased_df, dict.fromkeys(upper, "upper({0})"))


def apply_text_rules(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Replace blanks with null, then apply the source's trim and case rules."""
    trimmed_df = trim_columns(blank_to_null(df), spec.trim)
    return normalize_case(trimmed_df, spec.lowercase, spec.uppercase)


def safe_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to SQL types. Malformed or overflowing values become null."""
    current_types = dict(df.dtypes)
    casts = {
        name: sql_type
        for name, sql_type in types.items()
        if current_types.get(name) != sql_type
    }
    return _apply_sql_templates(
        df, {name: f"try_cast({{0}} AS {casts[name]})" for name in casts}
    )


def align_columns(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Order columns as declared, followed by undeclared columns and then lineage columns.

    Configured columns missing from the input are filled with null, so the affected rows are
    quarantined instead of failing the load.
    """
    input_columns = {name.lower() for name in df.columns}
    undeclared = [
        name for name in df.columns if spec.keep_undeclared and name not in LINEAGE
    ]
    lineage = [name for name in LINEAGE if name in input_columns]
    output_columns: dict[str, str] = {}
    for name in [*spec.columns, *undeclared, *spec.ruled_columns, *lineage]:
        output_columns.setdefault(name.lower(), name)
    if list(output_columns.values()) == df.columns:
        return df

    def build_select_expr(name: str) -> str:
        source = (
            quoted(name) if name.lower() in input_columns else "CAST(NULL AS STRING)"
        )
        return f"{source} AS {quoted(name)}"

    return df.selectExpr(*map(build_select_expr, output_columns.values()))


def conform_to_schema(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Conform raw rows to the source's silver schema without dropping invalid rows."""
    return safe_cast(apply_text_rules(align_columns(df, spec), spec), spec.columns)


def is_valid(required: Sequence[str]) -> Column:
    """Return a predicate that is true when all required columns are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in required) or "TRUE"
    )


def reject_reason(required: Sequence[str]) -> Column:
    """Why a row is invalid, such as ``missing: txn_ts,amount``; null for a valid row."""
    missing = [F.when(F.isnull(quoted(name)), name) for name in required]
    return F.when(
        ~is_valid(required), F.format_string("missing: %s", F.concat_ws(",", *missing))
    )


def filter_valid_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return rows where all required columns are non-null."""
    return df.where(is_valid(required))


def rejected_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return invalid rows, including duplicates, with their reject reason."""
    return df.where(~is_valid(required)).withColumn(
        REJECT_REASON, reject_reason(required)
    )


def clean_and_validate(raw_df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Clean and cast raw rows, returning every valid version of each key."""
    return filter_valid_rows(conform_to_schema(raw_df, spec), spec.required_columns)
