"""Profile a change feed with sketches. Each profile takes one pass and shuffles only a small summary per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from sightline.functions.columns import column
from sightline.functions.times import seconds_between

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def field_cardinality(versions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the exact non-null count (``filled``) and estimated ``distinct_values`` per object type and field."""
    profiles = []
    for field in fields:
        # Hash the values first because the sketch ignores empty strings.
        hashed = when(column(field).isNotNull(), xxhash64(column(field)))
        approx_distinct = hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_PRECISION))
        non_null_count = count(column(field))
        profiles.append(
            struct(
                lit(field).alias("field"),
                non_null_count.alias("filled"),
                least(approx_distinct, non_null_count).alias("distinct_values"),
            )
        )
    summary = versions.groupBy("object_type").agg(array(profiles).alias("profiles"))
    return summary.selectExpr("object_type", "inline(profiles)")


def arrival_lag(
    versions: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return the row count (``deliveries``) and approximate ingestion lag percentiles per ``object_type``.

    Each ``lag_p<n>`` is measured in seconds from a change to its arrival.
    """
    lag = seconds_between(col("system_modstamp"), col("arrived_at"))
    summary = versions.groupBy("object_type").agg(
        expr("count(*) AS deliveries"),
        percentile_approx(
            lag, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
        ).alias("lags"),
    )
    lag_exprs = [
        f"lags[{index}] AS lag_p{percentile}"
        for index, percentile in enumerate(percentiles)
    ]
    return summary.selectExpr("object_type", "deliveries", *lag_exprs)
