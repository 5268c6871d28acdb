"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a hash of their group, then by a hash of their id. The splitters between
shards are found by counting alone: every round counts the exact bytes below evenly spaced probes
inside the range that still holds a splitter, and narrows that range, until the bytes below each
splitter are near enough to its target. Only then do rows move, once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.steps import stored

#: Bits of a key that one round of probes settles: 1024 counts for each open splitter.
PROBE_BITS = 10
#: A splitter is near enough when it misses its target by this share of a shard's bytes.
TOLERANCE = 0.001
#: Rows of one group stay together unless that would move a splitter by more than this share.
GROUP_TOLERANCE = 0.02
#: Rows that are numbered together in one task, about.
BLOCK_ROWS = 10_000

_MIN = -(1 << 63)


@dataclass
class Splitter:
    """The first key of a shard, and the range of keys in which it is still sought."""

    target: float
    below: int = 0  # exact bytes below (group, low)
    group: int | None = None  # set once the splitter lies inside this group's rows
    low: int = _MIN
    bits: int = 64
    done: bool = False

    def prefix(self) -> tuple[int | None, int, int]:
        return self.group, self.low, self.bits


def _cell(key: Column, low: int, bits: int) -> Column:
    """The probe cell of a key within the range of 2^bits keys from ``low``."""
    return F.shiftrightunsigned(key - F.lit(low) if bits < 64 else key.bitwiseXOR(F.lit(_MIN)), bits - min(PROBE_BITS, bits)).cast("int")


def find_splitters(keys: DataFrame, shards: int) -> list[tuple[int, int]]:
    """The first (group key, row key) of the shards 1 to shards - 1; ``keys`` has g, r and size."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    mean = total / shards
    found = [Splitter(target=mean * i) for i in range(1, shards)]
    while open_ranges := sorted({s.prefix() for s in found if not s.done}, key=str):
        # One pass counts the bytes in the probe cells of all open ranges; the cells are at most shards x 1024.
        cells = []
        for k, (group, low, bits) in enumerate(open_ranges):
            key = F.col("g") if group is None else F.col("r")
            inside = F.lit(True) if group is None else F.col("g") == group
            if bits < 64:
                inside &= key.between(low, low + (1 << bits) - 1)
            cells.append(F.when(inside, F.struct(F.lit(k).alias("k"), _cell(key, low, bits).alias("cell"))))
        counted = (
            keys.select("size", F.explode(F.array_compact(F.array(*cells))).alias("at"))
            .groupBy("at.k", "at.cell").agg(F.sum("size").alias("size")).collect()
        )
        counts: dict[int, list[tuple[int, int]]] = {}
        for k, cell, size in sorted(map(tuple, counted)):
            counts.setdefault(k, []).append((cell, size))
        for s in found:
            if not s.done:
                _narrow(s, counts.get(open_ranges.index(s.prefix()), []), mean)
    return [(s.low, _MIN) if s.group is None else (s.group, s.low) for s in found]


def _narrow(s: Splitter, cells: list[tuple[int, int]], mean: float) -> None:
    """Move a splitter to the probe cell that holds its target, or settle it at a near edge."""
    step = s.bits - min(PROBE_BITS, s.bits)
    below = s.below
    for i, (cell, size) in enumerate(cells):
        if below + size < s.target and i < len(cells) - 1:
            below += size
            continue
        low = s.low + (cell << step)
        miss_low, miss_high = s.target - below, below + size - s.target
        single = step == 0
        allowed = TOLERANCE if not single else GROUP_TOLERANCE if s.group is None else float("inf")
        if min(abs(miss_low), abs(miss_high)) <= allowed * mean:
            high = low + (1 << step)
            if abs(miss_low) <= abs(miss_high) or high >= 1 << 63:
                s.low, s.below = low, below
            else:
                s.low, s.below = high, below + size
            s.done = True
        elif single:  # one group is too large to stay whole: go on among its rows
            s.group, s.low, s.bits, s.below = low, _MIN, 64, below
        else:
            s.low, s.bits, s.below = low, step, below
        return
    s.done = True


def shard_by_bytes(df: DataFrame, size_col: str, group: Column, row_id: Column, shards: int = 8) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (the row's place in it, gapless from 0) to every row.

    Shards hold nearly equal sums of ``size_col``. Rows of equal ``group`` share a shard unless
    the group is too large for that. Null groups and ids count as values of their own. Repeated
    rows each get a slot. An empty table gives an empty result. Existing columns named shard or
    slot are replaced. The rows are stored once, so that every
    count and the final exchange see the same keys; give only the columns that are needed.
    """
    keyed = stored(df.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(group).alias("g"),
        F.xxhash64(row_id).alias("r"),
    ))
    splitters = find_splitters(keyed.select("g", "r", "size"), shards)
    shard = F.lit(0)
    for g, r in splitters:
        shard = shard + ((F.col("g") > g) | ((F.col("g") == g) & (F.col("r") >= r))).cast("int")
    blocks = max(1, keyed.count() // shards // BLOCK_ROWS)
    placed = keyed.select("row", "r", shard.alias("shard"), F.pmod("r", F.lit(blocks)).alias("block"))
    # Slots: each block of a shard starts where the blocks before it end.
    starts = placed.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block",
        (F.sum("n").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))).alias("start"),
    )
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("r")) - 1
    return (
        placed.withColumn("within", within).join(starts, ["shard", "block"])
        .select("row.*", "shard", (F.coalesce("start", F.lit(0)) + F.col("within")).cast("long").alias("slot"))
    )
