"""Fixed-size, mergeable sketches that approximate aggregates without shuffling every value."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import get_shuffle_partitions

# 2^14 HyperLogLog registers give a standard error of 0.8% in 16 KB.
_REGISTER_BITS = 14
# KLL quantile sketch size, giving a rank error below 0.04% in about 200 KB.
_QUANTILE_K = 8192
# A frequent-items sketch is exact up to this many distinct values.
_MIN_COUNTERS = 10_000
# Parallelism floor, since a cluster that is still scaling up reports few cores.
_MIN_SKETCH_TASKS = 200


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` so the cost of merging per-partition sketches is independent of data size."""
    spark = df.sparkSession
    min_partitions = min(get_shuffle_partitions(spark), _MIN_SKETCH_TASKS)
    return df.coalesce(max(spark.sparkContext.defaultParallelism, min_partitions))


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch for ``hll_sketch_estimate``."""
    return F.hll_sketch_agg(value, _REGISTER_BITS)


def frequent_items(sql_expr: str, min_support: float) -> Column:
    """Aggregate the most frequent values of a SQL expression into ``item`` and ``count`` pairs.

    Every value occurring in at least a ``min_support`` fraction of rows is included. Counts are
    never underestimated, and are overestimated by at most ``min_support / 3`` of the row count.
    """
    num_counters = max(_MIN_COUNTERS, math.ceil(8 / min_support))
    return F.expr(
        f"approx_top_k({sql_expr}, {math.ceil(2 / min_support)}, {num_counters})"
    )


def amount_sketch(amount_col: str) -> Column:
    """Aggregate amounts into a KLL quantile sketch, using integer cents to preserve precision."""
    return F.kll_sketch_agg_bigint(
        (F.col(amount_col) * 100).cast("bigint"), _QUANTILE_K
    )


def amount_quantile(sketch_col: str, quantile: float) -> Column:
    """Return an approximate quantile from an ``amount_sketch``, always one of its input amounts."""
    cents = F.kll_sketch_get_quantile_bigint(sketch_col, F.lit(quantile))
    return (cents.cast("decimal(18,0)") / 100).cast("decimal(18,2)")
