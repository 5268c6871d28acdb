"""Packing of tokenized documents into sequences of fixed length by a grouping genetic algorithm.

A packing is a list of bins, and whole bins are what it inherits: a crossover injects well-filled
bins of one packing into another, removes the bins that now hold a document twice, and places the
displaced documents where they fit best. Documents are dealt out to blocks of bounded size. Each
block evolves on several islands; their best packings then migrate into one population, which goes
on. Documents of bins that are not full meet again in fewer blocks, until one block is left. Where most sizes leave room
in every bin, only the emptiest bins of each block go on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.bpe import encoder_of, share_tokenizer
from touchline.llm.steps import stored

BLOCK = 4096
ISLANDS = 3
GENERATIONS = 12
#: A bin filled to this share stays as it is after its round.
FULL = 0.998
#: Share of a block's bins, the emptiest ones, that go on where most bins can't be filled.
EMPTIEST = 0.125
#: Pieces that leave a worker together.
PIECES_AT_ONCE = 4096

Bins = list[list[int]]


def cut_into_pieces(df: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of every tokenized document: id, piece, start, length and ids, the tokens to train on.

    A document is its ids and then ``end_id``; only those longer than ``capacity`` are cut. A null
    or empty text is the end id alone. ids holds little-endian unsigned 32-bit integers.
    """
    name = share_tokenizer(df, tokenizer_file)
    end, step = int(end_id).to_bytes(4, "little"), 4 * capacity
    names = [id_col, "piece", "start", "length", "ids"]

    def batch(keys: pa.Array, row: list[int], piece: list[int], parts: list[bytes]) -> pa.RecordBatch:
        number, length = np.array(piece, np.int64), np.array([len(p) // 4 for p in parts], np.int64)
        columns = [pa.array(number, pa.int32()), pa.array(number * capacity), pa.array(length), pa.array(parts, pa.binary())]
        return pa.RecordBatch.from_arrays([keys.take(pa.array(row, pa.int64())), *columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder_of(name)
        for b in batches:
            row, piece, parts = [], [], []
            for i, ids in enumerate(coder.encode_batch(b.column(1).to_pylist())):
                ids += end
                for k in range(0, len(ids), step):
                    row.append(i), piece.append(k // step), parts.append(ids[k : k + step])
                    if len(parts) == PIECES_AT_ONCE:
                        yield batch(b.column(0), row, piece, parts)
                        row, piece, parts = [], [], []
            yield batch(b.column(0), row, piece, parts)

    rows = df.select(id_col, text_col)
    return rows.mapInArrow(run, f"`{id_col}` {dict(rows.dtypes)[id_col]}, piece int, start long, length long, ids binary")


def best_fit(bins: Bins, items: list[int], size: list[int], capacity: int) -> Bins:
    """Place items, largest first, each into the fullest bin that has room."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin with room r exists
    for i, b in enumerate(bins):
        room = capacity - sum(size[x] for x in b)
        by_room[room].append(i)
        rooms |= 1 << room
    for x in sorted(items, key=size.__getitem__, reverse=True):
        fitting = rooms >> size[x]
        if fitting:
            room = size[x] + (fitting & -fitting).bit_length() - 1
            i = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[i].append(x)
        else:
            i, room = len(bins), capacity
            bins.append([x])
        by_room[room - size[x]].append(i)
        rooms |= 1 << (room - size[x])
    return bins


def fitness(bins: Bins, size: list[int]) -> tuple[int, int]:
    """Fewer bins are better; among equals, the more uneven they are filled."""
    return -len(bins), sum(sum(size[x] for x in b) ** 2 for b in bins)


def crossover(into: Bins, source: Bins, size: list[int], capacity: int, rng: np.random.Generator) -> Bins:
    filled = sorted(source, key=lambda b: -sum(size[x] for x in b))[: max(1, len(source) // 2)]
    injected = [list(filled[i]) for i in np.flatnonzero(rng.random(len(filled)) < 0.5)]
    twice = {x for b in injected for x in b}
    kept = [list(b) for b in into if twice.isdisjoint(b)]
    placed = twice.union(*kept)
    return best_fit(injected + kept, [x for x in range(len(size)) if x not in placed], size, capacity)


def evolve(size: list[int], capacity: int, seed: int, population: list[Bins]) -> Bins:
    """The best packing found; stops at the least number of bins that the sizes allow."""
    rng = np.random.default_rng(seed)
    least = -(-sum(size) // capacity)
    people = population or [best_fit([], list(range(len(size))), size, capacity)]
    while len(people) < 4 and min(map(len, people)) > least:  # others start from a random half
        half = rng.permutation(len(size))[: len(size) // 2].tolist()
        people.append(best_fit(best_fit([], half, size, capacity), sorted(set(range(len(size))) - set(half)), size, capacity))
    for _ in range(GENERATIONS):
        people.sort(key=lambda b: fitness(b, size), reverse=True)
        if len(people[0]) <= least:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        people[-1] = crossover(people[a], people[b], size, capacity, rng)
    return max(people, key=lambda b: fitness(b, size))


def _bin_numbers(bins: Bins, n: int) -> list[int]:
    at = [0] * n
    for i, b in enumerate(bins):
        for x in b:
            at[x] = i
    return at


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0 in each sequence) to pieces with a ``length`` up to capacity.

    Every row is placed once, also repeated ones. An empty table gives an empty result. Existing
    columns of these names are replaced.
    """
    # The row number is fixed once it is stored, so all rounds see the same one.
    rows = stored(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()))
    done = rows.where(F.col("length") >= capacity).select("_row", (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left = rows.where(F.col("length") < capacity).select("_row", F.col("length").cast("int").alias("length"))
    n = left.count()
    most = n
    for turn in count():
        if not n:
            break
        blocks = min(-(-n // BLOCK), most)
        dealt = left.withColumn("block", F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(blocks)))
        placed = stored(_pack_blocks(dealt, capacity, turn))
        goes_on = F.col("fill") < FULL * capacity
        unfilled = placed.where(goes_on).count() if blocks > 1 else 0
        if unfilled > 0.7 * n:  # these sizes leave room in every bin, but the emptiest bins of several blocks may still make fewer
            goes_on &= F.col("emptiest")
            unfilled, most = placed.where(goes_on).count(), blocks // 2
        again, final = placed.where(goes_on), placed.where(~goes_on) if unfilled else placed
        done = done.union(final.select("_row", "sequence_id", "offset"))
        left, n = again.select("_row", "length"), unfilled
    return rows.join(done, "_row").drop("_row")


def _pack_blocks(dealt: DataFrame, capacity: int, turn: int) -> DataFrame:
    """One round: evolve each block on its islands, let their best packings migrate, and go on."""

    def island(key: tuple, items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("_row")
        best = evolve(items["length"].tolist(), capacity, int(key[1]), [])
        return pd.DataFrame({"block": [key[0]], "bins": [_bin_numbers(best, len(items))]})

    def together(key: tuple, items: pd.DataFrame, elites: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("_row").reset_index(drop=True)
        size, people = items["length"].tolist(), []
        for numbers in elites["bins"]:
            bins: Bins = [[] for _ in range(max(numbers) + 1)]
            for x, i in enumerate(numbers):
                bins[i].append(x)
            people.append(bins)
        bins = evolve(size, capacity, ISLANDS, people)
        at = pd.Series(_bin_numbers(bins, len(size)))
        by_bin = items["length"].groupby(at)
        emptiest = by_bin.sum().sort_values(kind="stable").index[: max(1, int(EMPTIEST * len(bins)))]
        return pd.DataFrame({
            "_row": items["_row"], "length": items["length"], "sequence_id": (turn << 56) + (int(key[0]) << 16) + at,
            "offset": by_bin.cumsum() - items["length"], "fill": by_bin.transform("sum"), "emptiest": at.isin(emptiest),
        })

    islands = dealt.withColumn("island", F.explode(F.array(*map(F.lit, range(ISLANDS)))))
    elites = islands.groupBy("block", "island").applyInPandas(island, "block long, bins array<int>")
    return dealt.groupBy("block").cogroup(elites.groupBy("block")).applyInPandas(
        together, "_row long, length int, sequence_id long, offset long, fill long, emptiest boolean"
    )
