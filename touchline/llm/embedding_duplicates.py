"""Near duplicates among embedding vectors by counting collisions in one-dimensional projections.

Vectors are held against others of their label only. Equal vectors are one *point* that stands for all of them.
Every point is projected on many random lines. For two unit vectors of a given cosine, the distance of their
places on a line is normally distributed, so it is known how often one falls into the window around the other.
Each projection is sorted, every point's window is cut out of it, and the points met there are counted.
Pairs that meet often enough are compared in full. The least count is the highest one that a pair just at the
threshold still reaches with the probability RECALL.

Not all points of a label meet in one task. The sides on which a point lies of the first lines are its *cell*.
Several tables of cells, each by other lines, bring a pair at the threshold together with the same probability;
the larger the label, the more lines cut a cell and the more tables there are. A pair is counted in the first of
the tables where both share a cell. Cells that stay large are cut into blocks, and all pairs of blocks are tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.near_duplicates import components
from touchline.llm.steps import stored

#: Projections whose windows are counted, the half width of a window in standard deviations, and the share of pairs at the
#: threshold that each of both steps finds.
LINES, WIDTH, RECALL = 24, 1.5, 0.99
#: Points that a cell should hold, and those of a block.
CELL, BLOCK = 512, 2048


def least_count(lines: int = LINES, width: float = WIDTH, recall: float = RECALL) -> int:
    """The highest number of collisions that a pair at the threshold reaches with probability ``recall``."""
    p = math.erf(width / math.sqrt(2))
    chance = [math.comb(lines, n) * p**n * (1 - p) ** (lines - n) for n in range(lines + 1)]
    return max(n for n in range(lines + 1) if sum(chance[n:]) >= recall)


def tables_of(cuts: int, cosine: float) -> int:
    """Tables of cells so that a pair at the threshold shares a cell in one of them with probability RECALL."""
    together = (1 - math.acos(cosine) / math.pi) ** cuts
    return math.ceil(math.log(1 - RECALL) / math.log(1 - together)) if cuts else 1


@lru_cache(maxsize=64)
def directions(size: int, lines: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, lines))


def collisions(left: np.ndarray, right: np.ndarray, half: float) -> np.ndarray:
    """How many projections (columns) place each point of ``right`` in the window around each point of ``left``."""
    counts = np.zeros((len(left), len(right)), np.uint8)
    for own, other in zip(left.T, right.T):
        order = np.argsort(other)
        placed = other[order]
        windows = zip(counts, np.searchsorted(placed, own - half), np.searchsorted(placed, own + half, "right"))
        for row, start, end in windows:
            row[order[start:end]] += 1
    return counts


def forest(a: np.ndarray, b: np.ndarray, n: int) -> list[int]:
    """Places of those links, at most n - 1, that join what all of them join."""
    root, kept = list(range(n)), []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = find(x), find(y)
        if x != y:
            root[x] = y
            kept.append(i)
    return kept


def _units(df: DataFrame, id_type: str, label_type: str) -> DataFrame:
    """id, label, unit vector in double precision and its point (a digest of both); null where a vector can't be linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, points = [], []
            for i, label, v in zip(*(c.to_pylist() for c in batch.columns)):
                x = np.array(v, float) if v and None not in v else np.zeros(1)
                top = np.abs(x).max()
                if i is None or label is None or not 0 < top < np.inf:
                    x = None
                else:
                    # Scaled first, so that very large or small components neither overflow nor vanish.
                    x = x / top
                    x /= math.sqrt(x @ x)
                units.append(x)
                points.append(None if x is None else xxhash.xxh3_128_digest(repr(label).encode() + x.tobytes()))
            columns = [*batch.columns[:2], pa.array(units, pa.list_(pa.float64())), pa.array(points, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "unit", "point"])

    return df.mapInArrow(run, f"id {id_type}, label {label_type}, unit array<double>, point binary")


def embedding_groups(df: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Every row's id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and their cosine is at least ``cosine`` (above 0) in double
    precision. No other link is made. Of pairs just at the threshold about 2 % may be missed, of closer ones fewer.
    component_id is the least id that links lead to, the own id included; kept marks that vector. Rows without a label,
    and vectors that are null, empty, zero or hold a null or non-finite component, link to nothing, and neither do
    vectors of different length. Rows without an id are never linked and have no component. Repeated rows are copies of
    each other.
    """
    id_type, label_type = dict(df.dtypes)[id_col], dict(df.dtypes)[label_col]
    units = stored(_units(df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")), id_type, label_type))
    distinct = units.where("point is not null").groupBy("point").agg(
        F.min("id").alias("least"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("unit").alias("unit")
    )
    # Lines that cut the cells of a label: each halves them.
    cuts = F.greatest(F.lit(0), F.ceil(F.log2(F.count("*") / F.lit(CELL)))).cast("int").alias("cuts")
    distinct = stored(distinct)
    points = distinct.join(distinct.groupBy("label").agg(cuts), "label")
    half = WIDTH * math.sqrt(2 - 2 * cosine)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The key of each point's cell in every table."""
        for batch in batches:
            keys = []
            for unit, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tables = tables_of(n, cosine)
                sides = np.array(unit) @ directions(len(unit), n * tables, 1) > 0
                keys.append((len(unit) << 40) + sides.reshape(tables, n) @ (1 << np.arange(n)))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(keys, pa.list_(pa.int64())), batch.column(0)], ["point", "label", "copies", "cells", "unit"])

    made = points.select("unit", "cuts", "point", "label", "copies").mapInArrow(
        cells, f"point binary, label {label_type}, copies long, cells array<long>, unit array<double>"
    )
    placed = stored(made).select("*", F.posexplode("cells").alias("table", "cell"))
    cell = ["label", "table", "cell"]
    blocks = placed.groupBy(cell).agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int")
    # Each block meets every other one and itself.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = placed.join(blocks.drop("n"), cell).select("*", own.alias("own"), other)
    met = met.select(*cell, "point", "copies", "cells", "unit", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    enough = least_count()

    def compare(group: pa.Table) -> pa.Table:
        """Links of each point within a pair of blocks, and the links that join its groups."""
        table, low, high = (group[c][0].as_py() for c in ("table", "low", "high"))
        unit = np.array(group["unit"].to_pylist())
        keys, copies, side = np.array(group["cells"].to_pylist()), group["copies"].to_numpy(), group["own"].to_numpy()
        places = unit @ directions(unit.shape[1], LINES, 2)
        left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
        a, b = np.nonzero(collisions(places[left], places[right], half) >= enough)
        a, b = left[a], right[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        linked = np.zeros(len(a), bool)
        for i in range(0, len(a), 20_000):
            x, y = a[i : i + 20_000], b[i : i + 20_000]
            first = (keys[x, :table] != keys[y, :table]).all(axis=1)
            linked[i : i + 20_000] = first & (np.einsum("ij,ij->i", unit[x], unit[y]) >= cosine)
        a, b = a[linked], b[linked]
        links = np.bincount(a, copies[b], len(unit)) + np.bincount(b, copies[a], len(unit))
        kept = forest(a, b, len(unit))
        joined = [None] * len(unit)
        ids = group["point"].to_pylist()
        # A forest has fewer links than points, so each point can carry one.
        for row, i in enumerate(kept):
            joined[row] = {"a": ids[a[i]], "b": ids[b[i]]}
        link = pa.struct([("a", pa.binary()), ("b", pa.binary())])
        return pa.table({"point": group["point"], "links": pa.array(links.astype(np.int64)), "joined": pa.array(joined, link)})

    found = stored(
        met.groupBy(*cell, "low", "high").applyInArrow(compare, "point binary, links long, joined struct<a:binary,b:binary>").where("links > 0 or joined is not null")
    )
    groups = components(found.where("joined is not null").select("joined.*").distinct()).select(F.col("id").alias("point"), F.col("label").alias("group"))
    linked = distinct.select("point", "least", "copies").join(found.groupBy("point").agg(F.sum("links").alias("links")), "point", "left")
    linked = linked.join(groups, "point", "left").withColumn("group", F.coalesce("group", "point"))
    least = linked.groupBy("group").agg(F.min("least").alias("component_id"))
    known = linked.join(least, "group").select("point", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return units.select("id", "point").join(known, "point", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
