"""Removal of long passages found more than once in the corpus.

A passage is a string of so many bytes or so many words. The method is that of suffix-array
construction by bucket refinement. Each position starts in the bucket of its word or 8-gram. The bucket
for twice the length follows from the identifiers of two buckets, the position's own and that of the later
offset where the second half begins; the identifiers are reused until they cover a third of a string or
more, and then a whole one. Identifiers are hashes of their parts,
so positions in different tasks agree on them without a common sort.

Not every position travels. Among all of these partial buckets inside a string, the one with the least
identifier (leftmost first) is its anchor. Equal strings have equal anchors, so:

1. Anchors are counted. Strings of an anchor that occurs once are unique.
2. Strings in a row that share an anchor are one stretch. A stretch that occurs twice is settled.
3. Only what is left, the stretches at the ends of repeats, is counted string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.llm.steps import stored

#: The least length of a string in bytes.
LEAST = 12
#: Bits of an identifier that are compared to choose anchors; the rest hold the position in the text.
_COMPARED = ~np.uint64((1 << 28) - 1)
_A, _B = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)


def refine(near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """The identifier of a bucket from those of its two parts."""
    x = (near ^ (near >> np.uint64(32))) * _A + far
    return (x ^ (x >> np.uint64(29))) * _B


def words_of(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Identifier, first byte and end of every word; white space is that of ASCII."""
    found = raw.split()
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    letters = np.frombuffer(raw, np.uint8)
    inside = ~((letters == 32) | ((letters >= 9) & (letters <= 13)))
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    return ids, edges[::2], edges[1::2]


class Stretches:
    """The strings of one text, grouped by anchor; strings start at every byte, or at every word."""

    def __init__(self, raw: bytes, length: int, words: bool = False):
        if words:
            ids, self.starts, self.ends = words_of(raw)
        self.units = len(ids) if words else len(raw)
        self.count = max(0, self.units - length + 1)
        if not self.count:
            self.first = self.end = np.empty(0, np.int64)
            self.anchor = self.union = self.string = np.empty(0, np.uint64)
            return
        size = 1
        if not words:
            ids = np.lib.stride_tricks.sliding_window_view(np.frombuffer(raw, np.uint8), 8).copy().view(np.uint64)[:, 0]
            ids = (ids ^ (ids >> np.uint64(31))) * _A
            size = 8
        while size * 3 <= length:
            ids = refine(ids[:-size], ids[size:])
            size *= 2
        # Two parts reach from end to end, with one between them if they leave a gap.
        self.string = refine(ids[: self.count], ids[length - size :])
        if 2 * size < length:
            middle = (length - size) // 2
            self.string = refine(self.string, ids[middle : middle + self.count])
        at = self._anchors(ids, length - size + 1)
        self.first = np.flatnonzero(np.diff(at, prepend=-1))
        self.end = np.append(self.first[1:], self.count)
        self.anchor = ids[at[self.first]]
        # Both end strings and the number between them stand for the whole stretch.
        self.union = refine(self.string[self.first], self.string[self.end - 1]) + (self.end - self.first).astype(np.uint64) * _A

    @staticmethod
    def _anchors(ids: np.ndarray, width: int) -> np.ndarray:
        """The place of the least identifier in every run of ``width``, by minima from both sides of fixed blocks."""
        key = (ids & _COMPARED) | np.arange(len(ids), dtype=np.uint64)
        blocks = np.full(-(-len(key) // width) * width, ~np.uint64(0))
        blocks[: len(key)] = key
        blocks = blocks.reshape(-1, width)
        forward = np.minimum.accumulate(blocks, axis=1).ravel()
        backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(ids) - width + 1
        return (np.minimum(backward[:n], forward[width - 1 : width - 1 + n]) & ~_COMPARED).astype(np.int64)

    def strings_of(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and identifier (with the anchor's) of every string in the chosen stretches."""
        sizes = (self.end - self.first)[chosen]
        which = np.repeat(np.flatnonzero(chosen), sizes)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.first[which]
        return place, which


def _members(values: np.ndarray, known: list[int] | None) -> np.ndarray:
    return np.isin(values.view(np.int64), np.array(known or [], np.int64))


def _runs(s: Stretches, length: int, settled: list[int] | None, unsettled: list[int] | None, strings: list[int] | None) -> list[tuple[int, int]]:
    """Maximal runs of bytes to remove from one text."""
    cover = np.zeros(s.units + 1, np.int64)
    whole = _members(s.union, settled)
    np.add.at(cover, s.first[whole], 1)
    np.add.at(cover, s.end[whole] - 1 + length, -1)
    if strings:
        place, which = s.strings_of(_members(s.anchor, unsettled) & ~whole)
        place = place[_members(refine(s.anchor[which], s.string[place]), strings)]
        np.add.at(cover, place, 1)
        np.add.at(cover, place + length, -1)
    edges = np.flatnonzero(np.diff((np.cumsum(cover[:-1]) > 0).astype(np.int8), prepend=0, append=0))
    start, end = edges[::2], edges[1::2]
    if hasattr(s, "starts"):
        start, end = s.starts[start], s.ends[end - 1]
    return list(zip(start.tolist(), end.tolist()))


def remove_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, words: bool = False) -> DataFrame:
    """Add ``n_bytes``, ``removed`` and ``kept_bytes`` to every row.

    A byte goes if it lies in a string of ``length`` bytes (at least LEAST) that also starts anywhere else, in the
    same text too. With ``words``, strings are of ``length`` words (at least 2), whatever white space is between them. ``removed`` holds the maximal runs as (start, end) in bytes, ``kept_bytes`` the rest of the UTF-8
    text; a cut may split a character. Null and short texts lose nothing; repeated rows repeat each other. Ids only
    bring rows together, so null and repeated ids are fine. Columns of these names are replaced; the others stay.
    """
    if length < (least := 2 if words else LEAST):
        raise ValueError(f"length must be at least {least}")
    docs = df.drop("n_bytes", "removed", "kept_bytes", "_k").withColumn("_k", F.xxhash64(id_col))
    texts = docs.select("_k", text_col)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                b = whole.slice(i, 1000)
                found = [Stretches((t or "").encode("utf-8", "surrogatepass"), length, words) for t in b.column(1).to_pylist()]
                lists = [pa.array([getattr(s, name).view(np.int64) for s in found], pa.list_(pa.int64())) for name in ("anchor", "union")]
                yield pa.RecordBatch.from_arrays([b.column(0), *lists], ["_k", "anchor", "union"])

    anchors = (
        texts.mapInArrow(stretches, "_k long, anchor array<long>, union array<long>")
        .select("_k", F.explode(F.arrays_zip("anchor", "union")).alias("s")).select("_k", "s.anchor", "s.union")
    )
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = stored(anchors.join(repeated, "anchor"))
    kinds = shared.groupBy("anchor", "union").agg(F.count("*").alias("n"), F.min("_k").alias("_donor"))
    again = F.col("n") > 1
    lists = (
        shared.join(kinds.select("anchor", "union", "n"), ["anchor", "union"]).groupBy("_k")
        .agg(F.collect_set(F.when(again, F.col("union"))).alias("settled"), F.collect_set(F.when(~again, F.col("anchor"))).alias("unsettled"))
    )
    # Strings of a settled stretch may also occur in an unsettled one: one text lends them for the count.
    donors = (
        kinds.where(again).join(kinds.where(~again).select("anchor").distinct(), "anchor").groupBy(F.col("_donor").alias("_k"))
        .agg(F.collect_set("union").alias("lent"))
    )
    lists = stored(lists.join(donors, "_k", "left"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for key, text, done, open_, lent in zip(*(c.to_pylist() for c in b.columns)):
                if open_ or lent:
                    s = Stretches((text or "").encode("utf-8", "surrogatepass"), length, words)
                    own = _members(s.anchor, open_) & ~_members(s.union, done)
                    place, which = s.strings_of(own | _members(s.union, lent))
                    ids = refine(s.anchor[which], s.string[place]).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), key)), pa.array(ids), pa.array(own[which])], ["_k", "string", "own"])

    known = docs.select("_k", text_col).join(lists, "_k", "left").select("_k", text_col, "settled", "unsettled", "lent")
    single = known.mapInArrow(strings, "_k long, string long, own boolean")
    twice = single.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    found = single.where("own").join(twice, "string").groupBy("_k").agg(F.collect_set("string").alias("strings"))

    joined = docs.join(lists.drop("lent"), "_k", "left").join(found, "_k", "left").drop("_k")
    own = [c for c in joined.columns if c not in ("settled", "unsettled", "strings")]
    at, names = own.index(text_col), [*own, "n_bytes", "removed", "kept_bytes"]
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                b = whole.slice(i, 1000)
                sizes, runs, kept = [], [], []
                for text, *known in zip(b.column(at).to_pylist(), *(c.to_pylist() for c in b.columns[len(own) :])):
                    raw = (text or "").encode("utf-8", "surrogatepass")
                    gone = _runs(Stretches(raw, length, words), length, *known) if known[0] or known[2] else []
                    sizes.append(len(raw))
                    runs.append([{"start": a, "end": z} for a, z in gone])
                    kept.append(b"".join(raw[a:z] for a, z in zip([0, *(z for _, z in gone)], [*(a for a, _ in gone), len(raw)])))
                made = [pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(span)), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays([*b.columns[: len(own)], *made], names)

    joined = joined.select(*own, "settled", "unsettled", "strings")
    schema = StructType([f for f in joined.schema.fields if f.name in own]).add("n_bytes", "long")
    more = df.sparkSession.createDataFrame([], "removed array<struct<start:long,end:long>>, kept_bytes binary").schema
    return joined.mapInArrow(cut, StructType([*schema.fields, *more.fields]))
