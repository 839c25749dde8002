"""Skew-tolerant window calculations over groups of any size.

A plain window sorts each group in one task, which fails when the busiest stockpile or loader
accounts for a third of all rows. Here the rows are range-partitioned evenly, so that a large
group spans many partitions (slices). Each partition is scanned independently and then adjusted
with the group's carry-over values from other partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitledger.sources.scratch import checkpoint, checkpoint_to_parquet

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`, which must be unique within a group."""

    sliced: DataFrame
    edge_groups: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        # Sampling the range bounds reads the input a second time. The checkpoint ensures that
        # every consumer sees the same partitions.
        partitioned = checkpoint_to_parquet(df).repartitionByRange(*keys, *order)
        sliced = checkpoint(partitioned.withColumn(_SLICE, F.spark_partition_id()))
        group_key = F.struct(_SLICE, *keys)
        edge_groups = (
            sliced.groupBy(_SLICE)
            .agg(F.array(F.min(group_key), F.max(group_key)).alias("edges"))
            .select(F.explode("edges").alias("_edge"))
        )
        return cls(sliced, edge_groups, keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows without repartitioning."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(
        self,
        *,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add named window columns computed over each group.

        `totals` are running sums that include the current row. `previous` and `following` are the
        nearest non-null values in earlier and later rows, respectively.
        """
        totals = totals or {}
        previous = previous or {}
        following = following or {}
        inputs = self.sliced.withColumns({**totals, **previous, **following})

        local_window = Window.partitionBy(_SLICE, *self.keys)
        rows_asc = local_window.orderBy(*self.order)
        rows_desc = local_window.orderBy(*map(F.desc, self.order))
        group_window = Window.partitionBy(*self.keys)
        slices_asc = group_window.orderBy(_SLICE)
        slices_desc = group_window.orderBy(F.desc(_SLICE))
        preceding = (Window.unboundedPreceding, -1)

        agg_exprs, carry_exprs, result_exprs = [], {}, {}
        for name in totals:
            agg_exprs.append(F.sum(name).alias(name))
            carry_exprs[name] = F.sum(name).over(slices_asc.rowsBetween(*preceding))
            local = F.sum(name).over(rows_asc.rowsBetween(Window.unboundedPreceding, 0))
            offset = F.col(f"_carry.{name}")
            result_exprs[name] = F.coalesce(local + offset, local, offset)
        for names, agg_func, row_window, slice_window in (
            (previous, F.max_by, rows_asc, slices_asc),
            (following, F.min_by, rows_desc, slices_desc),
        ):
            for name in names:
                sort_key = F.when(F.isnotnull(name), F.struct(*self.order))
                agg_exprs.append(agg_func(name, sort_key).alias(name))
                carry_exprs[name] = F.last(name, True).over(
                    slice_window.rowsBetween(*preceding)
                )
                local = F.last(name, True).over(row_window.rowsBetween(*preceding))
                result_exprs[name] = F.coalesce(local, f"_carry.{name}")

        # Only the first and last groups of a partition can cross a partition boundary, so both
        # broadcasts contain at most two rows per partition.
        group_key = F.struct(_SLICE, *self.keys)
        carry_df = (
            inputs.join(
                F.broadcast(self.edge_groups), group_key == F.col("_edge"), "left_semi"
            )
            .groupBy(_SLICE, *self.keys)
            .agg(*agg_exprs)
            .withColumns(carry_exprs)
            .select(group_key.alias("_group"), F.struct(*carry_exprs).alias("_carry"))
        )
        joined = inputs.join(
            F.broadcast(carry_df), group_key == F.col("_group"), "left"
        )
        return replace(
            self, sliced=joined.withColumns(result_exprs).drop("_group", "_carry")
        )
