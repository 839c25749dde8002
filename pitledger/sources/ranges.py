"""Tables that are range-partitioned by key, so a change rewrites only the affected partitions.

An upsert is an anti join and a union over the affected partitions, written to new folders. All
other partitions keep their files, and no merge is needed on read. Unchanged rows in an affected
partition are copied without a shuffle, unless the change set is of comparable size.

Partition `key_range=<n>` holds the keys from n up to the start of the next partition. Boundaries
are sampled from the keys by hash, so ranges are of similar size whether ids are dense, sparse or
clustered, and they split as they grow.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitledger.operators.lookup import bulk_lookup, fits_broadcast
from pitledger.operators.pruning import IdBloomFilter
from pitledger.sources.buckets import read_bucketed, save_bucketed
from pitledger.sources.schemas import check_schema
from pitledger.sources.scratch import checkpoint_to_parquet
from pitledger.sources.store import WRITE_COLUMN, Draft, State

# Spark config key that sets the mean number of keys per range.
RANGE_KEYS_SETTING = "spark.pitledger.rangeKeys"
# If unset, range size scales with the square root of the table size, within these bounds.
_ROOT_FACTOR = 32
_FEW_KEYS = 2**11
_MANY_KEYS = 2**22

# Rows are written without a shuffle if that produces at most this many files per folder or task.
_FEW_FILES = 4

_RANGE, _LOWEST = "key_range", -(2**63)
_BLOCK_BITS = 8

_Transform = Callable[[DataFrame], DataFrame]


class _PendingRows(NamedTuple):
    """Rows to write: `loose` is unordered; `scanned` comes from a scan and may be in key order."""

    loose: DataFrame
    scanned: DataFrame | None = None


def block_of(key: str) -> Column:
    """Return the `block` of consecutive ids that contains a key.

    Referencing blocks instead of keys keeps an index table small when one entry maps to many keys.
    """
    return F.shiftright(key, _BLOCK_BITS).alias("block")


def block_spans(blocks_df: DataFrame) -> DataFrame:
    """Convert each row's `block` to a `low` to `high` key span for `RangedTable.covering`."""
    low_expr = f"shiftleft(block, {_BLOCK_BITS})"
    return blocks_df.selectExpr(
        f"{low_expr} AS low", f"{low_expr} + {2**_BLOCK_BITS - 1} AS high"
    )


def _bigint_array_literal(values: Sequence[int]) -> str:
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<BIGINT>)"


def _range_index_sql(key_expr: str, starts: Sequence[int]) -> str:
    """Build a SQL binary search for the index of the last start <= `key_expr`. Null maps to 0."""
    steps = ", ".join(str(2**bit) for bit in reversed(range(len(starts).bit_length())))
    step_expr = f"if(get({_bigint_array_literal(starts)}, _at + _step) <= {key_expr}, _at + _step, _at)"
    return f"aggregate(array({steps}), 0, (_at, _step) -> {step_expr})"


def _partition_name(start: int) -> str:
    return f"{_RANGE}={start}"


@dataclass(frozen=True)
class RangedTable:
    """The key and partition layout of a published table. Key comparisons are null-safe."""

    name: str
    key: tuple[str, ...]
    # Integer SQL expression to range-partition by; defaults to the first key column.
    ranged_by: str | None = None
    # Mean number of distinct values per range, overriding the size derived from the row count.
    spacing: int | None = None
    # Subpartition columns and number of key buckets within each range.
    divided_by: tuple[str, ...] = ()
    buckets: int = 1

    def covering(self, snapshot: State, spans_df: DataFrame) -> DataFrame:
        """Read all rows of the partitions that overlap any span from `low` to `high`."""
        starts = self._starts(snapshot)
        if len(starts) == 1:
            return snapshot.read(self.name)
        bounds_df = spans_df.selectExpr(
            *(f"{_range_index_sql(c, starts)} AS {c}" for c in ("low", "high"))
        )
        indices = (
            bounds_df.distinct()
            .selectExpr("explode(sequence(low, high))")
            .distinct()
            .collect()
        )
        return snapshot.read(
            self.name, (_partition_name(starts[index]) for (index,) in indices)
        )

    def read(self, snapshot: State, among: DataFrame) -> DataFrame:
        """Read rows whose first key column is in single-column `among`, with partition pruning."""
        (column,) = among.columns
        if column != self._position:
            raise ValueError(f"table {self.name} is not ranged by {column}")
        spans_df = among.dropna().selectExpr(f"{column} AS low", f"{column} AS high")
        df = self.covering(snapshot, spans_df)
        if not fits_broadcast(among) and (
            bloom_filter := IdBloomFilter.if_worthwhile(among, df)
        ):
            df = df.where(bloom_filter.may_hold(column))
        return bulk_lookup(df, among.distinct(), column, how="left_semi")

    def replace(
        self,
        draft: Draft,
        df: DataFrame,
        *,
        unchanged: DataFrame | None = None,
        like: DataFrame | None = None,
        private: Sequence[str] = (),
        watch: _Transform | None = None,
    ) -> None:
        """Overwrite the table with `df` plus any `unchanged` rows from a scan.

        If `df` is expensive to compute twice, pass `like` to sample range boundaries from its keys.
        `watch` is applied to every row in the write stage, where Spark counts each task only once.
        """
        _, split_points = self._survey(df if like is None else like, [_LOWEST])
        self._write(
            draft,
            _PendingRows(df, unchanged),
            {_LOWEST, *split_points},
            [],
            private,
            watch,
        )

    def upsert(
        self,
        draft: Draft,
        df: DataFrame,
        *,
        remove: Column | None = None,
        private: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert rows by key, creating the table if needed, and return the upserted rows.

        Rows matching `remove` only delete their key. Keys must be unique among the other rows.
        """
        changes_df = checkpoint_to_parquet(df)
        upserts_df = (
            changes_df if remove is None else changes_df.where(~remove.eqNullSafe(True))
        )
        key_hash = f"xxhash64({', '.join(self.key)})"

        def drop_changed_keys(existing_df: DataFrame) -> DataFrame:
            return self._join(existing_df, changes_df.select(*self.key), "left_anti")

        def merge(existing_df: DataFrame) -> _PendingRows:
            check_schema(self.name, upserts_df.schema, existing_df.schema)
            if fits_broadcast(changes_df) or not draft.has(self.name):
                return _PendingRows(upserts_df, drop_changed_keys(existing_df))
            bloom_filter = IdBloomFilter.if_worthwhile(
                changes_df.selectExpr(f"{key_hash} AS id"), existing_df
            )
            if bloom_filter is None:
                return _PendingRows(
                    upserts_df.unionByName(
                        drop_changed_keys(existing_df), allowMissingColumns=True
                    )
                )
            may_match = bloom_filter.may_hold(key_hash)
            merged_df = upserts_df.unionByName(
                drop_changed_keys(existing_df.where(may_match)),
                allowMissingColumns=True,
            )
            return _PendingRows(merged_df, existing_df.where(~may_match))

        self._rewrite(draft, changes_df, merge, private)
        return upserts_df

    def accumulate(self, draft: Draft, df: DataFrame, *aggregates: Column) -> None:
        """Merge rows into an aggregate table whose non-key columns are `aggregates` by key."""
        changes_df = checkpoint_to_parquet(df)

        def merge(existing_df: DataFrame) -> _PendingRows:
            return _PendingRows(
                existing_df.unionByName(changes_df).groupBy(*self.key).agg(*aggregates)
            )

        self._rewrite(draft, changes_df, merge, ())

    def revise(
        self,
        draft: Draft,
        condition: Column,
        transform: _Transform,
        *,
        private: Sequence[str] = (),
    ) -> None:
        """Apply `transform` to the partitions that contain a row matching `condition`.

        The transform must modify only the matching rows and preserve keys, so no join is needed.
        """

        def merge(existing_df: DataFrame) -> _PendingRows:
            updated_df = transform(existing_df)
            return _PendingRows(updated_df.limit(0), updated_df)

        self._rewrite(draft, draft.read(self.name).where(condition), merge, private)

    def update(
        self,
        draft: Draft,
        before_df: DataFrame,
        after_df: DataFrame,
        is_changed: Column,
        *,
        unchanged: DataFrame | None = None,
        like: DataFrame | None = None,
        private: Sequence[str] = (),
        watch: _Transform | None = None,
    ) -> None:
        """Publish `after_df` and `unchanged`, which together are `before_df` with changes applied.

        `is_changed` flags the inserted and updated rows. If `before_df` is a plain read of this
        table as published, only the affected partitions are rewritten.
        """
        if self.is_published_as(draft, before_df):
            self.upsert(
                draft,
                (watch(after_df) if watch else after_df).where(is_changed),
                private=private,
            )
        else:
            like = before_df if like is None else like
            self.replace(
                draft,
                after_df,
                unchanged=unchanged,
                like=like,
                private=private,
                watch=watch,
            )

    def is_published_as(self, snapshot: State, df: DataFrame) -> bool:
        """Return whether `df` is a plain read of this range-partitioned table in the snapshot."""
        return self._is_ranged(snapshot) and df.sameSemantics(snapshot.read(self.name))

    def sync(self, draft: Draft, df: DataFrame, *, remove: Column) -> None:
        """Like `upsert`, for mostly unchanged input. Unchanged rows cause no partition rewrites."""
        if not draft.has(self.name):
            self.replace(draft, df.where(~remove.eqNullSafe(True)))
            return
        spans_df = df.selectExpr(
            f"{self._position} AS low", f"{self._position} AS high"
        )
        existing_df = self.covering(draft, spans_df)
        if existing_df.dtypes == df.dtypes:
            new_row = F.when(~remove.eqNullSafe(True), F.struct("*")).alias("_new")
            old_row = F.struct("*").alias("_old")
            joined_df = self._join(
                df.select(*self.key, new_row),
                existing_df.select(*self.key, old_row),
                "left",
            )
            changed_keys_df = checkpoint_to_parquet(
                joined_df.where("NOT _new <=> _old").select(*self.key)
            )
            df = self._join(df, changed_keys_df, "left_semi")
        self.upsert(draft, df, remove=remove)

    def remove(self, draft: Draft, keys_df: DataFrame) -> None:
        """Delete the rows whose key is in `keys_df`."""
        schema = draft.tables[self.name].public_schema()
        self.upsert(draft, keys_df.select(*self.key).to(schema), remove=F.lit(True))

    @contextmanager
    def differences(
        self, old: State, new: State
    ) -> Iterator[list[tuple[DataFrame, DataFrame]]]:
        """Yield (old, new) DataFrame pairs for the key intervals where two snapshots may differ.

        Partitions shared by both snapshots are skipped. Both sides of a pair have the same
        bucketing, so they join on the key without a shuffle, and there are enough pairs to match
        the parallelism of a shuffle. The DataFrames are valid only inside the `with` block.
        """
        if self.buckets == 1 or not (self._is_ranged(old) and self._is_ranged(new)):
            yield [(old.read(self.name), new.read(self.name))]
            return
        shared_partitions = dict(
            old.folders(self.name).items() & new.folders(self.name).items()
        )
        common_starts = sorted(set(self._starts(old)) & set(self._starts(new)))
        split_points = [
            start
            for start in common_starts
            if start == _LOWEST or _partition_name(start) not in shared_partitions
        ]
        num_tasks = int(new.spark.conf.get("spark.sql.shuffle.partitions"))
        bounds = [
            *split_points[:: math.ceil(len(split_points) * self.buckets / num_tasks)],
            2**63,
        ]
        range_filters = [
            F.col(_RANGE).between(low, end - 1) for low, end in pairwise(bounds)
        ]
        with ExitStack() as stack:

            def read_intervals(snapshot: State) -> list[DataFrame]:
                scan_df = snapshot.read(
                    self.name,
                    snapshot.folders(self.name).keys() - shared_partitions.keys(),
                )
                partition_schema = (
                    StructType().add(WRITE_COLUMN, "string").add(_RANGE, "long")
                )
                partition_schema = StructType(
                    [
                        *partition_schema,
                        *(scan_df.schema[name] for name in self.divided_by),
                    ]
                )
                bucketed_df = stack.enter_context(
                    read_bucketed(scan_df, partition_schema, self.key, self.buckets)
                )
                return [
                    bucketed_df.where(range_filter).select(scan_df.columns)
                    for range_filter in range_filters
                ]

            yield list(zip(read_intervals(old), read_intervals(new), strict=True))

    @property
    def _position(self) -> str:
        return self.ranged_by or self.key[0]

    def _join(self, left_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        """Join on the key. As in `bulk_lookup`, broadcast only if the size check allows it."""
        key_aliases = {name: f"_other_{name}" for name in self.key}
        right_df = right_df.withColumnsRenamed(key_aliases)
        right_df = right_df.hint("broadcast" if fits_broadcast(right_df) else "merge")
        join_conditions = [
            F.equal_null(name, alias) for name, alias in key_aliases.items()
        ]
        return left_df.join(right_df, join_conditions, how).drop(*key_aliases.values())

    def _is_ranged(self, snapshot: State) -> bool:
        partitions = snapshot.folders(self.name)
        return snapshot.has(self.name) and all(
            name.startswith(f"{_RANGE}=") for name in partitions
        )

    def _starts(self, snapshot: State) -> list[int]:
        """Return the sorted range starts. A table without range partitions counts as one range."""
        partitions = snapshot.folders(self.name) if self._is_ranged(snapshot) else ()
        return sorted({_LOWEST, *(int(name.partition("=")[2]) for name in partitions)})

    def _survey(self, df: DataFrame, starts: list[int]) -> tuple[list[int], list[int]]:
        """Return the starts of the ranges `df` affects, and split points sampled from its keys."""
        hash_fraction = (
            f"shiftrightunsigned(xxhash64(bigint({self._position})), 11) / pow(2, 53)"
        )
        keys_df = df.selectExpr(
            f"bigint({self._position}) AS position", f"{hash_fraction} AS draw"
        )
        by_range = keys_df.groupBy(F.expr(_range_index_sql("position", starts)))
        range_stats = by_range.agg(F.count("*"), F.min("draw")).collect()
        row_count = sum(count for _, count, _ in range_stats)
        scaled_size = max(_ROOT_FACTOR * math.isqrt(row_count), _FEW_KEYS * len(starts))
        configured_size = int(df.sparkSession.conf.get(RANGE_KEYS_SETTING, "0"))
        sample_rate = 1 / (
            self.spacing
            or configured_size
            or self.buckets * min(scaled_size, _MANY_KEYS)
        )
        split_points = []
        if any(min_hash < sample_rate for *_, min_hash in range_stats):
            sampled_df = (
                keys_df.where(F.col("draw") < sample_rate)
                .select("position")
                .dropna()
                .distinct()
            )
            split_points = [position for (position,) in sampled_df.collect()]
        return [starts[index] for index, *_ in range_stats], split_points

    def _rewrite(
        self,
        draft: Draft,
        changes_df: DataFrame,
        merge: Callable[[DataFrame], _PendingRows],
        private: Sequence[str],
    ) -> None:
        """Rewrite the partitions affected by `changes_df`, applying `merge` to their rows."""
        affected_starts, split_points = self._survey(changes_df, self._starts(draft))
        partitions = draft.folders(self.name).keys()
        retained_partitions = (
            partitions - set(map(_partition_name, affected_starts))
            if self._is_ranged(draft)
            else set()
        )
        existing_df = (
            draft.read(self.name, partitions - retained_partitions)
            if draft.has(self.name)
            else changes_df.limit(0)
        )
        self._write(
            draft,
            merge(existing_df),
            {_LOWEST, *affected_starts, *split_points},
            sorted(retained_partitions),
            private,
            None,
        )

    def _write(
        self,
        draft: Draft,
        pending_rows: _PendingRows,
        starts: set[int],
        retained_partitions: Sequence[str],
        private: Sequence[str],
        watch: _Transform | None,
    ) -> None:
        sorted_starts = sorted(starts)
        partition_columns = [_RANGE, *self.divided_by]
        start = F.expr(
            f"get({_bigint_array_literal(sorted_starts)}, {_range_index_sql(self._position, sorted_starts)})"
        )
        ranged_dfs = (
            df.withColumn(_RANGE, start) for df in pending_rows if df is not None
        )
        output_df = self._gathered(_PendingRows(*ranged_dfs), partition_columns)
        output_df = (watch(output_df) if watch else output_df).sortWithinPartitions(
            *partition_columns, *self.key
        )

        def save(folder: str) -> None:
            if self.buckets > 1:
                save_bucketed(
                    output_df, folder, partition_columns, self.key, self.buckets
                )
            else:
                output_df.write.partitionBy(*partition_columns).parquet(folder)

        draft.write(
            self.name,
            pending_rows.loose.schema,
            save,
            keep=retained_partitions,
            private=private,
        )

    def _gathered(
        self, pending_rows: _PendingRows, partition_columns: Sequence[str]
    ) -> DataFrame:
        """Union the pending rows, shuffling only as needed so each task writes to few folders."""
        unordered_df, scanned_df = pending_rows
        if scanned_df is not None and (
            fits_broadcast(scanned_df)
            or self._is_scattered(scanned_df, partition_columns)
        ):
            unordered_df = unordered_df.unionByName(
                scanned_df, allowMissingColumns=True
            )
            scanned_df = None
        # Unlike a repartition, a rebalance splits a skewed range across several tasks.
        unordered_df = unordered_df.hint("rebalance", *partition_columns)
        return (
            unordered_df
            if scanned_df is None
            else unordered_df.unionByName(scanned_df, allowMissingColumns=True)
        )

    def _is_scattered(self, df: DataFrame, partition_columns: Sequence[str]) -> bool:
        task_folders_df = df.select(
            F.spark_partition_id(), F.struct(*partition_columns)
        ).toDF("task", "folder")
        counts = (F.count("*"), F.count_distinct("task"), F.count_distinct("folder"))
        num_files, num_tasks, num_folders = (
            task_folders_df.distinct().agg(*counts).first()
        )
        return num_files > _FEW_FILES * max(num_tasks, num_folders * self.buckets)
