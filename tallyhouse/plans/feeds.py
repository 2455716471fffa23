"""Data quality reports for feed owners. Each report accepts the raw loads of any source."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.columns import (
    INGEST_TS,
    LINEAGE,
    business_columns,
    hash_columns,
    quoted,
)
from tallyhouse.config import SourceSpec
from tallyhouse.frames import record_key, create_small_df, create_time_spine, union_all
from tallyhouse.functions.measures import round_percentage, conditional_sum, percent
from tallyhouse.functions.sketches import distinct_sketch, coalesce_for_sketch
from tallyhouse.operators import cleaning, versions
from tallyhouse.operators.joins import salt_counts_from_frequencies, salted_join
from tallyhouse.operators.recency import max_time_expr
from tallyhouse.storage.scratch import materialize
from tallyhouse.times import collect_load_times


def rejection_reasons(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Count rejected rows per delivery and reason, with their percentage of the delivery."""
    reason = cleaning.reject_reason(spec.required_columns)
    rejected_count = F.col("rejected")
    delivered_count = F.col("delivery_rows")
    return (
        cleaning.conform_to_schema(raw, spec)
        .groupBy(F.col(INGEST_TS).alias("delivered_at"), reason.alias("reject_reason"))
        .agg(F.count("*").alias("rejected"))
        .withColumn(
            "delivery_rows",
            F.sum(rejected_count).over(Window.partitionBy("delivered_at")),
        )
        .where(F.isnotnull("reject_reason"))
        .withColumn(
            "rejected_pct",
            round_percentage(percent(rejected_count, delivered_count), 1),
        )
    )


def cast_failures(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Count blanks, successful casts and failed casts for each non-string column.

    Also reports the most frequent value that failed to cast.
    """
    cast_types = {
        name: sql_type
        for name, sql_type in spec.columns.items()
        if sql_type != "string"
    }

    def check_cast(name: str) -> Column:
        raw_value = cleaning.null_if_blank(name)
        failed_value = F.when(raw_value.try_cast(cast_types[name]).isNull(), raw_value)
        return F.struct(
            F.lit(name).alias("column_name"),
            raw_value.isNull().alias("empty"),
            failed_value.alias("failure"),
        )

    cast_results = raw.select(F.inline(F.array(*map(check_cast, cast_types))))
    counts = cast_results.groupBy("column_name", "empty", "failure").agg(
        F.count("*").alias("n")
    )
    column_spine = create_small_df(
        raw.sparkSession, [(name,) for name in cast_types], "column_name string"
    )
    is_blank = F.col("empty")
    is_failed = F.isnotnull("failure")
    top_failure = F.min(F.when(is_failed, F.struct(F.negative("n"), "failure")))
    return (
        union_all([counts, column_spine])
        .groupBy("column_name")
        .agg(
            conditional_sum(is_blank, "n").alias("blank"),
            conditional_sum(~is_blank & ~is_failed, "n").alias("converted"),
            conditional_sum(is_failed, "n").alias("failed"),
            top_failure["failure"].alias("commonest_failure"),
        )
    )


def column_profile(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Profile each declared column: blank count, maximum length and approximate distinct count.

    Uses a single scan with a fixed-size sketch per column, so no values are shuffled.
    """
    row_count = F.count("*")

    def build_profile(name: str) -> Column:
        column = quoted(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("rows"),
            (row_count - F.count(column)).alias("blank"),
            F.max(F.length(column)).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("distinct_values"),
        )

    profiles = F.array(*map(build_profile, spec.columns)).alias("profiles")
    return (
        coalesce_for_sketch(cleaning.blank_to_null(raw))
        .agg(profiles)
        .select(F.inline("profiles"))
    )


def column_completeness(bronze: DataFrame) -> DataFrame:
    """Report each column's non-null and null counts, and the first load that populated it.

    Intended for tables that have gained columns through schema evolution.
    """

    def build_stats(name: str) -> Column:
        is_populated = F.isnotnull(quoted(name))
        first_populated_ts = F.min(F.when(is_populated, F.col(INGEST_TS)))
        return F.struct(
            F.lit(name.lower()),
            F.count_if(is_populated),
            F.count_if(~is_populated),
            first_populated_ts,
        )

    fields = "column_name: string, filled_rows: long, null_rows: long, first_filled_at: timestamp"
    source_cols = bronze.drop(*LINEAGE).columns
    column_stats = F.array(*map(build_stats, source_cols)).cast(
        f"array<struct<{fields}>>"
    )
    return bronze.agg(column_stats.alias("fills")).select(F.inline("fills"))


def rule_change_impact(
    raw: DataFrame, spec: SourceSpec, proposed_spec: SourceSpec
) -> DataFrame:
    """Return the silver keys that applying ``proposed_spec`` would add, remove or change.

    Values are compared as strings to support columns whose declared type changes. Only keys with
    a row affected by the rule change are reprocessed, unless version ordering may also differ.
    """
    typed_dfs = [
        cleaning.conform_to_schema(raw, rules) for rules in (spec, proposed_spec)
    ]
    common_cols = [
        name for name in business_columns(typed_dfs[0]) if name in typed_dfs[1].columns
    ]
    values = F.array(*(F.col(quoted(name)).cast("string") for name in common_cols))
    same_version_order = (
        typed_dfs[0].dtypes == typed_dfs[1].dtypes
        and spec.watermark_column == proposed_spec.watermark_column
    )
    affected_keys = (
        materialize(_find_affected_keys(raw, spec, proposed_spec, values))
        if same_version_order
        else None
    )

    def get_current_values(df: DataFrame, rules: SourceSpec, alias: str) -> DataFrame:
        key = record_key([*map(quoted, rules.primary_key)])
        if affected_keys is not None:
            df = df.join(affected_keys, key == affected_keys["_affected"], "left_semi")
        return versions.get_current_versions(df, rules).select(key, values.alias(alias))

    before_df, after_df = map(
        get_current_values, typed_dfs, (spec, proposed_spec), ("before", "after")
    )
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    diff_exprs = (
        F.when(~before[i].eqNullSafe(after[i]), name)
        for i, name in enumerate(common_cols)
    )
    changed_cols = F.when(change_type == "changed", F.concat_ws(",", *diff_exprs))
    return (
        before_df.join(after_df, "record_key", "full")
        .where(~before.eqNullSafe(after))
        .select(
            "record_key",
            change_type.alias("change"),
            changed_cols.alias("changed_columns"),
        )
    )


def _find_affected_keys(
    raw: DataFrame, spec: SourceSpec, proposed_spec: SourceSpec, values: Column
) -> DataFrame:
    """Return old and new keys of rows whose key, validity or ``values`` differ between specs."""
    df = raw.select(F.struct("*").alias("_raw"))
    for alias, rules in (("_before", spec), ("_after", proposed_spec)):
        typed_df = cleaning.conform_to_schema(
            df.select("_raw.*", "*"), replace(rules, keep_undeclared=True)
        )
        key = record_key([*map(quoted, rules.primary_key)])
        outcome = F.struct(key, cleaning.is_valid(rules.required_columns), values)
        df = typed_df.select(*df.columns, outcome.alias(alias))
    keys_expr = "explode(array(_before.record_key, _after.record_key)) AS _affected"
    return df.where("_before <> _after").selectExpr(keys_expr).distinct()


def duplicate_keys(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Return keys with multiple valid rows, with their row, distinct version and delivery counts.

    Most keys are unique. Counting key hashes filters those out first, so full rows are shuffled
    only for the few candidate duplicates.
    """
    hashed_df = cleaning.conform_to_schema(raw, spec).withColumn(
        "_key", hash_columns(spec.primary_key)
    )
    duplicate_hashes = materialize(hashed_df.groupBy("_key").count().where("count > 1"))
    salt_counts = salt_counts_from_frequencies(duplicate_hashes, ["_key"], "count")
    salt_cols = [*map(quoted, hashed_df.columns)]
    valid_df = cleaning.filter_valid_rows(hashed_df, spec.required_columns)
    candidates = salted_join(
        valid_df,
        duplicate_hashes.select("_key"),
        ["_key"],
        "left_semi",
        salt_cols,
        salt_counts,
    )
    keys = [quoted(name) for name in spec.primary_key]
    return (
        candidates.groupBy(*keys)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(*map(quoted, business_columns(hashed_df)))).alias(
                "versions"
            ),
            F.count_distinct(INGEST_TS).alias("deliveries"),
        )
        .where("copies > 1")
        .select(record_key(keys), "copies", "versions", "deliveries")
    )


def stale_keys(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Return silver keys with no valid row in a full-snapshot source's latest delivery."""
    keys = [quoted(name) for name in spec.primary_key]
    valid_load_ts = F.when(cleaning.is_valid(spec.required_columns), F.col(INGEST_TS))
    per_key = (
        cleaning.conform_to_schema(raw, spec)
        .groupBy(*keys)
        .agg(
            F.max(valid_load_ts).alias("last_confirmed_at"),
            F.max(INGEST_TS).alias("last_seen_at"),
        )
    )
    last_delivery = max_time_expr(raw, INGEST_TS)
    reason = F.when(F.col("last_seen_at") == last_delivery, "rejected").otherwise(
        "absent"
    )
    stale_df = per_key.where(F.col("last_confirmed_at") < last_delivery)
    return stale_df.select(
        record_key(keys), "last_confirmed_at", reason.alias("reason")
    )


def unresolved_rejects(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Return keys that the source should resend because their latest load had only invalid rows.

    These keys are either missing from silver or still hold their values from ``last_valid_at``.
    """
    keys = [quoted(name) for name in spec.primary_key]
    load_ts = F.col(INGEST_TS)
    is_valid = cleaning.is_valid(spec.required_columns)
    per_key = (
        cleaning.filter_valid_rows(
            cleaning.conform_to_schema(raw, spec), spec.primary_key
        )
        .groupBy(*keys)
        .agg(
            F.count_if(~is_valid).alias("rejected_rows"),
            F.max(F.when(~is_valid, load_ts)).alias("last_rejected_at"),
            F.max(F.when(is_valid, load_ts)).alias("last_valid_at"),
        )
    )
    unresolved_df = per_key.where(
        "last_valid_at IS NULL OR last_valid_at < last_rejected_at"
    )
    return unresolved_df.select(
        record_key(keys), "rejected_rows", "last_rejected_at", "last_valid_at"
    )


def snapshot_changes(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Count valid keys added, changed, unchanged and removed between consecutive full snapshots.

    Silver never deletes rows, so a truncated snapshot passes every other check. Here it
    shows up as a spike in ``removed``.
    """
    keys = spec.primary_key
    load_times = collect_load_times(raw)
    per_load = versions.deduplicate_per_load(
        cleaning.conform_to_schema(raw, spec), spec
    )
    key_window = versions.load_order_window(keys)
    next_load = F.col(versions.NEXT_LOAD)
    in_previous_load = F.lag(next_load).over(key_window).eqNullSafe(F.col(INGEST_TS))
    has_changed = versions.differs_from_previous(per_load, keys)
    change_flags = {
        "added": ~in_previous_load,
        "changed": in_previous_load & has_changed,
        "unchanged": in_previous_load & ~has_changed,
        "removed": ~F.lead(INGEST_TS).over(key_window).eqNullSafe(next_load),
    }
    counts = (
        versions.with_next_load(per_load, load_times)
        .withColumns(change_flags)
        .groupBy(INGEST_TS, next_load)
        .agg(*(F.count_if(name).alias(name) for name in change_flags))
    )
    # A removal is detected on the key's last row but attributed to the following delivery.
    exploded_counts = counts.withColumn(
        "delivered_at", F.explode(F.array(INGEST_TS, next_load))
    )
    is_same_load = F.col("delivered_at") == F.col(INGEST_TS)
    time_spine = create_time_spine(raw.sparkSession, "delivered_at", load_times)
    return (
        union_all([time_spine, exploded_counts.where(F.isnotnull("delivered_at"))])
        .groupBy("delivered_at")
        .agg(
            *(
                conditional_sum(is_same_load, name).alias(name)
                for name in ("added", "changed", "unchanged")
            ),
            conditional_sum(~is_same_load, "removed").alias("removed"),
        )
    )


def late_arrivals(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Count new, resent, corrected and late transactions per delivery, with the maximum lateness.

    A new transaction is late if it precedes the delivery's watermark, the latest event time of all
    earlier deliveries. ``max_days_late`` is therefore the lookback that a watermark-based
    incremental load would need.
    """
    per_load = versions.deduplicate_per_load(
        cleaning.conform_to_schema(raw, spec), spec
    )
    arrival_type = (
        F.when(
            F.lag(INGEST_TS)
            .over(versions.load_order_window(spec.primary_key))
            .isNull(),
            "new",
        )
        .when(versions.differs_from_previous(per_load, spec.primary_key), "corrected")
        .otherwise("resent")
    )
    event_time = F.col(quoted(spec.watermark_column))
    watermark = F.col("_mark")
    watermarks = _get_delivery_watermarks(raw, spec)
    arrivals = versions.with_mapped_load_time(
        per_load.withColumn("kind", arrival_type), "_mark", watermarks
    )
    time_spine = create_time_spine(
        raw.sparkSession, INGEST_TS, [load_ts for load_ts, _ in watermarks]
    )
    is_late = (F.col("kind") == "new") & (event_time < watermark)
    return (
        union_all([arrivals, time_spine])
        .groupBy(F.col(INGEST_TS).alias("delivered_at"))
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(f"{name}_txns")
                for name in ("new", "resent", "corrected")
            ),
            F.count_if(is_late).alias("late_txns"),
            F.max(F.when(is_late, F.datediff(watermark, event_time))).alias(
                "max_days_late"
            ),
        )
    )


def _get_delivery_watermarks(
    raw: DataFrame, spec: SourceSpec
) -> list[tuple[int, int | None]]:
    """Return a (load time, watermark) pair for each delivery, in epoch microseconds.

    The watermark is the latest valid event time across all earlier deliveries.
    """
    event_time = F.unix_micros(F.col(quoted(spec.watermark_column)).cast("timestamp"))
    valid_event_time = F.when(cleaning.is_valid(spec.required_columns), event_time)
    max_per_load = (
        cleaning.conform_to_schema(raw, spec)
        .groupBy(F.unix_micros(INGEST_TS))
        .agg(F.max(valid_event_time))
    )
    watermarks, watermark = [], None
    for load_ts, max_event_time in sorted(max_per_load.collect()):
        watermarks.append((load_ts, watermark))
        watermark = max(
            (micros for micros in (watermark, max_event_time) if micros is not None),
            default=None,
        )
    return watermarks
