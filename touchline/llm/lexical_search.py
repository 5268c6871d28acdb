"""Search for the documents that best match the terms of a query, over bit-sliced signatures.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. Every document has a
Bloom filter of its terms and of how often they occur: the element (term, n) is in it if the document holds
the term n times or more. Documents of like size share a block and a filter width, and the block is stored by
bit, not by document: one slice holds bit j of all of its documents. The slices of an element's bits, combined
by "and", mark at least the documents that have the element. The weighted sums of these marks are upper bounds
of the scores.

The documents with the highest bounds are scored exactly first. What remains can only matter where its bound
reaches the k-th of those scores; all such documents are read and scored too. So the result is exact, and only
the documents that may be in it are read.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.steps import stored

#: Numbers of occurrences that are elements of their own.
LEVELS = (1, 2, 3, 4, 6, 10, 20)
#: Bits of an element, and bits of the filter for each element: less than 1 % of absent ones seem present.
HASHES, ROOM = 4, 12
#: Documents of a block, cells of its matrix, and queries whose bounds are reckoned at once, at most.
DOCUMENTS, CELLS, QUERIES = 1024, 1 << 24, 256
#: Characters of all queries together, which go to every task.
MOST_QUERY_TEXT = 50_000_000
#: A document of average length counts its terms like this; the part that grows with length is a quarter.
SCALE, FIXED, GROWING = 12, 75, 25

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_FACTORS = np.random.default_rng(3).integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def elements(hashes: np.ndarray, level: int) -> np.ndarray:
    """The elements (term, level) of hashed terms."""
    x = (hashes ^ np.uint64(level)) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(29))


def bits(found: np.ndarray, width: int) -> np.ndarray:
    """The bits of each element in a filter of ``width``, one row for each hash function."""
    return ((_FACTORS[:, None] * found) >> np.uint64(33)) % np.uint64(width)


def hashed(words) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def slices(sets: list[np.ndarray], width: int) -> np.ndarray:
    """The filters of a block by bit: row j holds bit j of every document, eight to a byte."""
    marks = np.zeros((width, len(sets)), bool)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    marks[bits(np.concatenate(sets), width), rows] = True
    return np.packbits(marks, axis=1)


def _blocks(sets: list[np.ndarray]) -> Iterator[list[int]]:
    """Documents of like size together: places in ``sets``, none of them empty."""
    block: list[int] = []
    for k in sorted((k for k, s in enumerate(sets) if len(s)), key=lambda k: len(sets[k])):
        least = len(sets[block[0]]) if block else 0
        if block and (len(block) >= DOCUMENTS or len(sets[k]) > 1.3 * least + 8 or ROOM * len(sets[k]) * len(block) > CELLS):
            yield block
            block = []
        block.append(k)
    if block:
        yield block


def index_documents(df: DataFrame, wanted: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each block of documents: ids, lengths (terms of each), the width and slices of the filters, and
    for every wanted term how many documents hold it (found and documents). Documents without terms are in no block."""
    place = {t: i for i, t in enumerate(wanted)}
    rows = df.select(id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, lengths, held = [], [], []
            for text in batch.column(1).to_pylist():
                counts = Counter(terms(text))
                hashes, times = hashed(counts), np.fromiter(counts.values(), np.int64, len(counts))
                sets.append(np.concatenate([elements(hashes[times >= n], n) for n in LEVELS if n == 1 or (times >= n).any()]))
                lengths.append(int(times.sum()))
                held.append([place[t] for t in place.keys() & counts.keys()])
            for block in _blocks(sets):
                width = ROOM * max(len(sets[k]) for k in block)
                found, documents = np.unique(np.array([t for k in block for t in held[k]], np.int64), return_counts=True)
                made = slices([sets[k] for k in block], width).tobytes()
                values = [[lengths[k] for k in block], found, documents]
                columns = [pa.array([v], pa.list_(pa.int64())) for v in values]
                ids = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), batch.column(0).take(pa.array(block)))
                yield pa.RecordBatch.from_arrays([ids, *columns, pa.array([width]), pa.array([made])], ["ids", "lengths", "found", "documents", "width", "slices"])

    kind = dict(rows.dtypes)[id_col]
    return rows.mapInArrow(run, f"ids array<{kind}>, lengths array<long>, found array<long>, documents array<long>, width long, slices binary")


class Questions(NamedTuple):
    """All queries with the weights of their terms (repeats added up), and the size of the corpus."""

    weights: list[dict[bytes, int]]
    documents: int
    terms: int

    def norm(self, length):
        """How much a document's length dampens the number of times that it holds a term."""
        return FIXED + GROWING * length * self.documents // self.terms

    def score(self, query: int, counts: Counter, norm: int) -> int:
        return sum(w * (10**9 * counts[t] // (1000 * counts[t] + SCALE * norm)) for t, w in self.weights[query].items() if t in counts)


class Bounds:
    """Upper bounds of the scores of all queries, for one block after the other."""

    def __init__(self, questions: Questions):
        self.questions = questions
        self.groups = []
        for start in range(0, len(questions.weights), QUERIES):
            some = questions.weights[start : start + QUERIES]
            place = {t: i for i, t in enumerate(sorted({t for q in some for t in q}))}
            self.groups.append((hashed(place), [(np.array([place[t] for t in q], np.int64), np.array([*q.values()], np.float32)) for q in some]))

    def of(self, lengths: np.ndarray, width: int, packed: bytes) -> np.ndarray:
        """One row for each query, one column for each document of the block."""
        n = len(lengths)
        stored_bits = np.frombuffer(packed, np.uint8).reshape(width, -1)
        damp = SCALE * self.questions.norm(lengths).astype(float)
        # A document without the next level's element holds the term less often than that.
        most = [10**9 * (up - 1.0) / (1000 * (up - 1.0) + damp) for up in LEVELS[1:]] + [np.full(n, 1e6)]
        out = np.zeros((len(self.questions.weights), n))
        row = 0
        for hashes, some in self.groups:
            held = np.ones(len(hashes), bool)
            for k, level in enumerate(LEVELS):
                marks = np.zeros((len(hashes), stored_bits.shape[1]), np.uint8)
                marks[held] = np.bitwise_and.reduce(stored_bits[bits(elements(hashes[held], level), width)], axis=0)
                held = marks.any(axis=1)
                if not held.any():
                    break
                present = np.unpackbits(marks, axis=1, count=n).astype(np.float32)
                more = most[k] - (most[k - 1] if k else 0)
                for i, (at, weight) in enumerate(some):
                    at_all = held[at]
                    if at_all.any():
                        out[row + i] += more * (weight[at_all] @ present[at[at_all]])
            row += len(some)
        # Sums in single precision may fall short by a little.
        return out * (1 + 1e-5)


def _pairs(query: np.ndarray, ids: pa.Array, bound: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), ids, pa.array(bound)], ["query", "id", "bound"])


def search(df: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores for each query: ``query_id``, rank (from 1), ``id_col`` and score.

    A term's weight is floor(1000 ln((2N + 2) / (2d + 1))), where d of the N documents with terms hold it. A term that
    occurs n times adds its weight times 10^9 n / (1000 n + 12 m), rounded down; m is 100 for a document of average
    length. A query's repeated terms count each time. Documents that share no term with a query are not in its result;
    equal scores are ranked by id. Null texts have no terms. Documents without an id count in the statistics but are not
    found. Repeated rows are found each, and so are repeated queries. Queries go to every task, so their texts together
    may have MOST_QUERY_TEXT characters at most; more are refused.
    """
    spark = df.sparkSession
    if (queries.agg(F.sum(F.length(query_text))).first()[0] or 0) > MOST_QUERY_TEXT:
        raise ValueError(f"queries have more than {MOST_QUERY_TEXT} characters; search for them in several calls")
    asked = queries.select(query_id, query_text).collect()
    sought = [Counter(terms(q[1])) for q in asked]
    vocabulary = sorted({t for q in sought for t in q})
    index = stored(index_documents(df, vocabulary, id_col, text_col))
    total = index.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    # One number for each term of the queries.
    held = dict(index.select(F.inline(F.arrays_zip("found", "documents"))).groupBy("found").agg(F.sum("documents")).collect())
    documents, length = total[0] or 0, total[1] or 1
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i, t in enumerate(vocabulary)}
    questions = Questions([{t: n * weight[t] for t, n in q.items()} for q in sought], documents, length)
    shared = spark.sparkContext.broadcast(questions)
    kind = dict(df.dtypes)[id_col]
    blocks = index.select("ids", "lengths", "width", "slices")

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        made = Bounds(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, lengths, width, packed = (c[i] for c in batch.columns)
                yield ids.values, made.of(lengths.values.to_numpy(), width.as_py(), packed.as_py())

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k highest bounds of each query in this task."""
        best_ids, best = None, np.zeros((len(questions.weights), 0))
        for ids, found in bounds(batches):
            # All ids seen so far that are still among the best of some query.
            best_ids = ids if best_ids is None else pa.concat_arrays([best_ids, ids])
            best = np.hstack([best, found])
            if best.shape[1] > k:
                keep = np.unique(np.argpartition(-best, k, axis=1)[:, :k])
                best_ids, best = best_ids.take(pa.array(keep)), best[:, keep]
        if best_ids is not None:
            for i, row in enumerate(best):
                top = np.argsort(-row)[:k]
                top = top[row[top] > 0]
                yield _pairs(np.full(len(top), i), best_ids.take(pa.array(top)), row[top])

    def scored(pairs: DataFrame) -> DataFrame:
        """Exact scores of documents for queries (columns query and id)."""
        wanted = pairs.groupBy("id").agg(F.collect_set("query").alias("queries"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for row, (text, some) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                    counts = Counter(terms(text))
                    norm = shared.value.norm(counts.total())
                    out += [(q, row, s) for q in some if (s := shared.value.score(q, counts, norm)) > 0]
                query, row, score = zip(*out) if out else ((), (), ())
                ids = batch.column(0).take(pa.array(row, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), ids, pa.array(score, pa.int64())], ["query", "id", "score"])

        texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        return texts.join(wanted, "id").select("id", "text", "queries").mapInArrow(run, f"query int, id {kind}, score long")

    def top(pairs: DataFrame, *order) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query").orderBy(*order))
        return pairs.withColumn("rank", rank).where(F.col("rank") <= k)

    first = top(blocks.mapInArrow(highest, f"query int, id {kind}, bound double"), F.desc("bound"))
    reached = top(scored(first), F.desc("score")).where(F.col("rank") == k).select("query", "score").collect()
    floors = np.ones(len(questions.weights))
    for query, score in reached:
        floors[query] = score

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found in bounds(batches):
            query, document = np.nonzero(found >= floors[:, None])
            yield _pairs(query, ids.take(pa.array(document)), found[query, document])

    ranked = top(scored(blocks.mapInArrow(possible, f"query int, id {kind}, bound double")), F.desc("score"), "id")
    names = spark.createDataFrame([(i, q[0]) for i, q in enumerate(asked)], f"query int, `{query_id}` {dict(queries.dtypes)[query_id]}")
    return ranked.join(F.broadcast(names), "query").select(query_id, "rank", F.col("id").alias(id_col), "score")
