"""Exact medians computed from value histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_lower_median(
    histogram: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add each key's lower median to a histogram that has a `count` column.

    Pre-aggregating bounds the sort by the number of distinct scale readings, not the row count.
    """
    key_window = Window.partitionBy(*keys)
    reaches_midpoint = 2 * F.sum("count").over(key_window.orderBy(value)) >= F.sum(
        "count"
    ).over(key_window)
    return histogram.withColumn(name, F.when(reaches_midpoint, value)).withColumn(
        name, F.min(name).over(key_window)
    )
