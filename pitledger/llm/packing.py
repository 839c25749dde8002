"""Pack document pieces into training sequences using the minimum bin slack heuristic.

For each bin, a subset-sum search over the remaining lengths selects and removes the combination
that leaves the least slack (Gupta and Ho, 1999). Pieces of equal length are interchangeable, so
the search only needs counts by length, and a combination is reused while enough pieces remain.
The plan therefore covers the whole corpus, but its size depends only on the bin capacity. Each
piece is then assigned a slot based on its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.operators.ordered import OrderedGroups
from pitledger.sources.scratch import checkpoint_to_parquet

_SLOT_FIELDS = (
    "size",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "per_sequence",
)

# Pairs of (combination of lengths, number of bins that use it).
PackingPlan = list[tuple[Counter[int], int]]


def find_best_fit_combination(counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the piece counts by length that best fill `capacity` without exceeding it.

    `counts` holds the available pieces by length. Ties prefer longer pieces, which saves the short
    ones that are easier to fit later.
    """
    if counts.get(capacity):
        return Counter([capacity])
    # Subset-sum bitset: bit n of `sums` is set if pieces of the lengths seen so far can sum to n.
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in sorted(length for length in counts if length <= capacity):
        history.append((length, sums))
        # Binary splitting: groups of 1, 2, 4, ... pieces can represent any count.
        remaining = min(counts[length], capacity // length)
        group_size = 1
        while remaining:
            sums = (sums | sums << length * group_size) & capacity_mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)
    total = sums.bit_length() - 1
    combination = Counter()
    for length, previous_sums in reversed(history):
        count = min(counts[length], total // length)
        while not previous_sums >> (total - count * length) & 1:
            count -= 1
        combination[length] = count
        total -= count * length
    return +combination


def _fill_bins(
    counts: Mapping[int, int], capacity: int, num_seed_pieces: int
) -> PackingPlan:
    """Seed each bin with the `num_seed_pieces` longest pieces that fit, then minimise its slack."""
    remaining, plan = +Counter(counts), []
    while remaining:
        unused, combination, slack = dict(remaining), Counter(), capacity
        for _ in range(num_seed_pieces):
            if longest := max(
                (size for size in unused if unused[size] and size <= slack), default=0
            ):
                combination[longest] += 1
                unused[longest] -= 1
                slack -= longest
        combination += find_best_fit_combination(unused, slack)
        num_bins = min(
            remaining[length] // count for length, count in combination.items()
        )
        remaining -= {length: num_bins * count for length, count in combination.items()}
        plan.append((combination, num_bins))
    return plan


def plan_bins(counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Build a packing plan for all pieces, given their `counts` by length.

    Early perfect fits can leave only long pieces for the last bins. Seeding each bin with a long
    piece prevents this (Fleszar and Hindi, 2002). The best number of seed pieces depends on the
    lengths, so the best of three plans is returned, stopping early if one reaches the lower bound.
    """
    lower_bound = -(-sum(length * counts[length] for length in counts) // capacity)
    plans = {}
    for num_seed_pieces in (1, 0, 2):
        plan = _fill_bins(counts, capacity, num_seed_pieces)
        plans.setdefault(sum(num_bins for _, num_bins in plan), plan)
        if lower_bound in plans:
            break
    return plans[min(plans)]


def _generate_slots(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_FIELDS` tuple per combination and length, mapping piece ranks to positions."""
    assigned, seq_id = Counter(), 0
    for combination, num_bins in plan_bins(counts, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + num_bins * count, seq_id, offset, count
            assigned[length] += num_bins * count
            offset += length * count
        seq_id += num_bins


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both contiguous from 0.

    Pieces must have `doc_id`, `piece` and a `length` from 1 to `capacity`; a null or out-of-range
    length raises `ValueError`. Pieces of equal length are assigned in order of `doc_id` (nulls
    first) and `piece`, and duplicate rows each get their own slot. Other columns are preserved, but
    existing `sequence_id` and `offset` columns are overwritten. Empty input returns no rows.
    """
    # Rank only the key columns, so token ids are shuffled just once, in the join on `serial`.
    row_id = F.monotonically_increasing_id().alias("serial")
    with_row_id = checkpoint_to_parquet(
        pieces.select(row_id, F.struct("*").alias("row"))
    )
    keys_df = with_row_id.select("row.length", "row.doc_id", "row.piece", "serial")
    ordered = OrderedGroups.of(keys_df, ["length"], ["doc_id", "piece", "serial"])
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(ordered.rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    slots = [
        dict(zip(_SLOT_FIELDS, slot, strict=True))
        for slot in _generate_slots(counts, capacity)
    ]
    plan = pa.Table.from_pylist(
        slots, pa.schema([(name, pa.int64()) for name in _SLOT_FIELDS])
    )
    ranked = ordered.scan(totals={"rank": F.lit(1)}).rows.withColumn(
        "rank", F.col("rank") - 1
    )
    with_slots = ranked.join(
        F.broadcast(pieces.sparkSession.createDataFrame(plan)),
        F.expr("length = size AND rank >= first_rank AND rank < end_rank"),
    )
    assignments = with_slots.selectExpr(
        "serial",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * size AS offset",
    )
    row = F.col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, F.col(name))
    return (
        with_row_id.join(assignments, "serial").select(row.alias("row")).select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return a row per `sequence_id` with concatenated `ids` and per-piece `doc_ids`, `offsets`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
