"""Lookup joins that neither drop nor duplicate rows.

A lookup table has one row per key. It is broadcast if its inputs pass a size check. Otherwise it
uses a shuffle join, structured so that adaptive query execution (AQE) can split skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Join keys: each key column of the lookup table, mapped to the left-side expression it must equal.
# A plain name refers to the column of that name on both sides.
Keys = str | Sequence[str] | Mapping[str, Column | str]

# Maximum input per task for building a hash table, since hash tables cannot spill.
_MAX_HASHED_INPUT_BYTES = 128 * 2**20


def _key_expressions(on: Keys) -> dict[str, Column]:
    if not isinstance(on, Mapping):
        on = {name: name for name in ([on] if isinstance(on, str) else on)}
    return {
        name: F.col(key) if isinstance(key, str) else key for name, key in on.items()
    }


def _join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str,
    where: Column | None,
    *,
    splittable: bool,
) -> DataFrame:
    keys = _key_expressions(on)
    aliases = {name: f"_key_{name}" for name in keys}
    key_pairs = [(key, F.col(aliases[name])) for name, key in keys.items()]
    if splittable:
        key_pairs.append(tuple(map(F.array, key_pairs[0])))
    conditions = [left == right for left, right in key_pairs] + (
        [] if where is None else [where]
    )
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    *,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Perform an equi-join that lets Spark split skewed keys, including null, across tasks.

    AQE splits a skewed partition only if both sides are shuffled specifically for that join and
    no downstream step relies on its partitioning. This rules out a plain join to a table just
    grouped by the key. Adding a redundant copy of the key, which nothing else groups by, fixes it.
    """
    return _join(rows, table, on, how, where, splittable=True)


def input_sizes(table: DataFrame) -> list[int]:
    """Return the size in bytes of each leaf relation in the table's logical plan."""
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())]


def fits_broadcast(table: DataFrame, growth: int = 1) -> bool:
    """Whether all inputs of the table together are within `spark.sql.autoBroadcastJoinThreshold`.

    `growth` is the most rows that the table holds per row of its inputs. Spark's own estimate
    multiplies the sizes of joined inputs, and would have the large side shuffled for nothing.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return sum(input_sizes(table)) * growth <= threshold


def min_per_key(
    table: DataFrame, keys: Keys, value: Column | str, name: str
) -> DataFrame:
    """Build a lookup table with the minimum non-null value per non-null key, in column `name`.

    This is the tie-breaker for all ambiguous master data. Pass a struct to keep columns together.
    """
    key_exprs = _key_expressions(keys)
    value = F.col(value) if isinstance(value, str) else value
    entries = table.select(
        *(key.alias(k) for k, key in key_exprs.items()), value.alias(name)
    )
    not_null = " AND ".join(f"{column} IS NOT NULL" for column in (*key_exprs, name))
    return entries.where(not_null).groupBy(*key_exprs).agg(F.min(name).alias(name))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    *,
    how: str = "left",
    where: Column | None = None,
    growth: int = 1,
) -> DataFrame:
    """Add the table's non-key columns to `rows`, replacing columns of the same name.

    Unmatched rows get nulls, and null keys never match. With `how` set to "inner", "left_semi"
    or "left_anti" the lookup also filters. `where` is an additional join condition for tables
    with multiple rows per key; at most one of those rows may satisfy it.
    """
    keys = _key_expressions(on)
    if how in ("left", "inner") and (
        stale := (set(table.columns) - set(keys)) & set(rows.columns)
    ):
        rows = rows.drop(*stale)
    if fits_broadcast(table, growth):
        return _join(rows, F.broadcast(table), keys, how, where, splittable=False)
    return skew_join(rows, table, keys, how=how, where=where)


def bulk_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    *,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Run a `lookup`, forcing a sort-merge join unless the table passes the broadcast size check.

    Intended for tables with about as many rows as their inputs. Spark underestimates a narrow
    projection of a wide, compressed input, and would broadcast millions of keys via the driver.
    """
    table = table if fits_broadcast(table) else table.hint("merge")
    return lookup(rows, table, on, how=how, where=where)


def derive_from_lookups(
    rows: DataFrame,
    inputs: Mapping[str, Column],
    apply_lookups: Callable[[DataFrame], DataFrame],
    outputs: Sequence[str],
    tables: Sequence[DataFrame],
) -> DataFrame:
    """Add the `outputs` that `apply_lookups` derives from `tables` using only the named `inputs`.

    If a table is too large to broadcast, the lookups run on the distinct inputs only. Skewed keys
    then collapse to one row, and `rows` is shuffled once instead of once per lookup. The outputs
    are hash-joined back, since sorting by a struct costs several times as much as the shuffle.
    """
    if all(map(fits_broadcast, tables)):
        derived = apply_lookups(rows.withColumns(dict(inputs)))
        return derived.drop(*(set(derived.columns) - {*rows.columns, *outputs}))
    input_struct = F.struct(*(value.alias(name) for name, value in inputs.items()))
    distinct = (
        rows.select(input_struct.alias("_inputs"))
        .distinct()
        .select("_inputs", "_inputs.*")
    )
    # The inputs are already unique. `dropDuplicates` proves this to the optimizer, so it can
    # eliminate this join when the next `derive_from_lookups` call computes its distinct inputs.
    derived = (
        apply_lookups(distinct).select("_inputs", *outputs).dropDuplicates(["_inputs"])
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if max(input_sizes(rows)) <= num_partitions * _MAX_HASHED_INPUT_BYTES:
        derived = derived.hint("shuffle_hash")
    # As in `skew_join`, a redundant key lets AQE split skewed inputs. This one copies no data.
    first_input = next(iter(inputs))
    derived = derived.withColumn("_blank", F.isnull(F.col("_inputs")[first_input]))
    on = {"_inputs": input_struct, "_blank": F.isnull(inputs[first_input])}
    return _join(rows.drop(*outputs), derived, on, "left", None, splittable=False)


def split_method(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, forcing codegen to start a new Java method for later steps.

    Whole-stage codegen fuses a chain of broadcast joins into one method. Above 8,000 bytes the JVM
    does not JIT-compile it, and it runs several times slower. An `explode` starts a new method.
    """
    return rows.selectExpr("*", "explode(array(0)) AS _once").drop("_once")
