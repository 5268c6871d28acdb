"""Which tokens of two tokenizers cover the same bytes of a text.

A byte-level BPE (side A) and a piece BPE with byte fallback (side B) cut the same bytes differently.
Each side is a sparse matrix of tokens by bytes, kept in compressed rows. The row-by-row product of
one matrix with the other transposed has an entry for every pair of tokens that overlap: the number
of bytes they share. Pairs that also end together close a *group*, the least stretch that both sides
cut alike. The product of groups by bytes with bytes by tokens then tells which tokens are in which
group, and so which of them are linked by sharing one.

How often two ids are linked in the whole corpus is counted over blocks of documents. A block counts
its own pairs first, so a frequent pair is one row for each block, not one for each text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.bpe import byte_letters, share_tokenizer
from touchline.llm.steps import stored

#: How byte-level vocabularies cut a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text that are multiplied at once, and those that share one count of pairs.
SLICE, BLOCK = 1 << 17, 1 << 23
#: White-space characters in a row from which the slower library encodes a text.
LONG_SPACE = 100_000


class Rows(NamedTuple):
    """A sparse matrix of ones: row i has its columns at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def product(left: Rows, right: Rows, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of every entry of the product, ordered by row, then column.

    Gustavson's method: each entry (i, k) on the left adds row k on the right to row i of the result.
    ``width`` is the number of columns on the right.
    """
    sizes = (right.starts[1:] - right.starts[:-1])[left.columns]
    row = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    before = np.cumsum(sizes) - sizes
    column = right.columns[np.repeat(right.starts[left.columns] - before, sizes) + np.arange(len(row))]
    entry = row * width + column
    if np.any(entry[1:] < entry[:-1]):
        entry.sort()
    first = np.flatnonzero(np.diff(entry, prepend=-1))
    return entry[first] // width, entry[first] % width, np.diff(first, append=len(entry))


class Tokens(NamedTuple):
    """The tokens of many texts in a row: their ids, and the byte after each one's last."""

    ids: np.ndarray
    ends: np.ndarray

    def by_bytes(self) -> Rows:
        return Rows(np.append(0, self.ends), np.arange(self.ends[-1] if len(self.ends) else 0))

    def of_bytes(self) -> Rows:
        """The transposed matrix: for each byte its one token."""
        sizes = np.diff(self.ends, prepend=0)
        return Rows(np.arange(sizes.sum() + 1), np.repeat(np.arange(len(sizes)), sizes))


class Alignment(NamedTuple):
    """Overlaps of the tokens of both sides as (a, b, shared bytes), and each token's group."""

    a: np.ndarray
    b: np.ndarray
    shared: np.ndarray
    closes: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray


def align(a: Tokens, b: Tokens) -> Alignment:
    """Align two tokenizations of the same bytes."""
    i, k, shared = product(a.by_bytes(), b.of_bytes(), max(1, len(b.ids)))
    closes = a.ends[i] == b.ends[k]
    groups = Tokens(np.arange(closes.sum()), a.ends[i[closes]])
    a_group, b_group = (product(side.by_bytes(), groups.of_bytes(), max(1, len(groups.ids)))[1] for side in (a, b))
    return Alignment(i, k, shared, closes, a_group, b_group)


class TokenizerPair:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, byte_bpe: str, piece_bpe: str):
        with open(byte_bpe, encoding="utf-8") as f:
            spec = json.load(f)
        model, cut = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or spec["normalizer"] or cut["type"] != "ByteLevel" or not cut["use_regex"] or cut["add_prefix_space"]:
            raise ValueError("the first tokenizer must be a plain byte-level BPE")
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(map(value.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level BPE must follow its merges")
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.a_slow = Tokenizer.from_file(byte_bpe)
        self.a_slow.encode_special_tokens = True
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.a_bytes[i] = piece
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
        self.b_bytes = [self.piece_bytes(i) for i in range(self.b.get_piece_size())]
        #: Each id as text, followed by each of the marks.
        self.written = np.array([[f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes)))] for mark in ",|;"], "S")
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))

    def piece_bytes(self, i: int) -> bytes:
        if self.b.is_byte(i):
            return bytes([int(self.b.id_to_piece(i)[3:-1], 16)])
        return b"" if self.b.is_control(i) or self.b.is_unknown(i) else self.b.id_to_piece(i).replace("▁", " ").encode()

    def a_ids(self, text: str) -> list[int]:
        """The ids of side A. The faster library can't match very long runs of white space."""
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            return self.a_slow.encode(text, add_special_tokens=False).ids
        return self.a.encode_ordinary(text)

    def tokens(self, texts: list[str | None]) -> tuple[Tokens, Tokens, np.ndarray, np.ndarray]:
        """The tokens of all texts in a row for both sides, and each text's number of them.

        The second tokenizer puts a space before each text, so the first gets one too. Side A spells every text. Texts
        that the tokens of side B do not spell, and null and empty ones, have none.
        """
        a_ids, b_ids, n_a, n_b = [], [], np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for k, (text, b) in enumerate(zip(texts, self.b.encode([t or "" for t in texts], num_threads=1))):
            if text:
                if b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode():
                    a = self.a_ids(" " + text)
                    a_ids += a
                    b_ids += b
                    n_a[k], n_b[k] = len(a), len(b)
        a, b = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
        return Tokens(a, np.cumsum(self.a_sizes[a])), Tokens(b, np.cumsum(self.b_sizes[b])), n_a, n_b


@lru_cache(maxsize=1)
def tokenizers(byte_bpe: str, piece_bpe: str) -> TokenizerPair:
    """One pair for each worker process; the files were sent to every executor."""
    return TokenizerPair(SparkFiles.get(byte_bpe), SparkFiles.get(piece_bpe))


def slices(batch: pa.RecordBatch, column: int = 1) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with up to SLICE characters of text; a longer text is one part."""
    sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + SLICE, "right")))
        yield batch.slice(start, end - start)
        start = end


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """One list for each size, cut from a row of values."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, kind))


def token_links(df: DataFrame, byte_bpe: str, piece_bpe: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The aligned tokens of every text: ``id_col``, a and b (token ids), a_group and b_group (group of each token, from
    0) and overlaps (positions of two tokens and the bytes they share).

    Tokens of one group are linked by it. Null and empty texts, and texts that the tokens of one side do not spell, have
    empty lists. Repeated rows stay repeated, and further columns are left out.
    """
    files = share_tokenizer(df, byte_bpe), share_tokenizer(df, piece_bpe)
    rows = df.select(id_col, text_col)
    pair = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("bytes", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for batch in batches for s in slices(batch)):
            a, b, n_a, n_b = tokenizers(*files).tokens(part.column(1).to_pylist())
            found = align(a, b)
            text_of = np.repeat(np.arange(part.num_rows), n_a)[found.a]
            a_first, b_first = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
            groups = np.bincount(text_of[found.closes], minlength=part.num_rows)
            group_first = np.cumsum(groups) - groups
            places = [found.a - a_first[text_of], found.b - b_first[text_of], found.shared]
            overlaps = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in places], fields=list(pair))
            offsets = pa.array(np.append(0, np.cumsum(np.bincount(text_of, minlength=part.num_rows))), pa.int32())
            columns = [
                part.column(0), lists(a.ids, n_a, pa.int32()), lists(b.ids, n_b, pa.int32()),
                lists(found.a_group - np.repeat(group_first, n_a), n_a, pa.int32()),
                lists(found.b_group - np.repeat(group_first, n_b), n_b, pa.int32()),
                pa.ListArray.from_arrays(offsets, overlaps),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "a", "b", "a_group", "b_group", "overlaps"])

    fields = "a array<int>, b array<int>, a_group array<int>, b_group array<int>, overlaps array<struct<a:int,b:int,bytes:int>>"
    return rows.mapInArrow(run, f"`{id_col}` {dict(rows.dtypes)[id_col]}, {fields}")


def groups_text(pair: TokenizerPair, a: Tokens, b: Tokens, found: Alignment, sizes: np.ndarray) -> Iterator[bytes]:
    """For each text, of ``sizes`` tokens on both sides together, its groups as in ``a1,a2|b1;a3|b2,b3``."""
    groups = int(found.closes.sum())
    a_in, b_in = np.bincount(found.a_group, minlength=groups), np.bincount(found.b_group, minlength=groups)
    parts = np.empty(len(a.ids) + len(b.ids), pair.written.dtype)
    # In a group the ids of A come first, so each id moves back by what the other side has before it.
    before = np.cumsum(b_in) - b_in, np.cumsum(a_in)
    for side, tokens, group in ((0, a, found.a_group), (1, b, found.b_group)):
        last = np.diff(group, append=groups) > 0
        parts[np.arange(len(group)) + before[side][group]] = pair.written[np.where(last, 1 + side, 0), tokens.ids]
    start = 0
    for end in np.cumsum(sizes).tolist():
        yield parts[start:end].tobytes().replace(b"\0", b"")[:-1]
        start = end


class Block:
    """Documents that count their linked pairs together."""

    FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"

    def __init__(self):
        self.documents: list[list] = []
        self.links: list[np.ndarray] = []
        self.characters = 0

    def add(self, ids: list, texts: list[str | None], pair: TokenizerPair) -> None:
        a, b, n_a, n_b = pair.tokens(texts)
        found = align(a, b)
        n = np.bincount(np.repeat(np.arange(len(ids)), n_a)[found.a[found.closes]], minlength=len(ids)).tolist()
        digests = [hashlib.sha256(t).hexdigest() if t else "" for t in groups_text(pair, a, b, found, n_a + n_b)]
        self.documents += zip(ids, n_a.tolist(), n_b.tolist(), n, n, digests)
        self.links.append(a.ids[found.a[found.closes]] << 32 | b.ids[found.b[found.closes]])
        self.characters += sum(len(t or "") for t in texts)

    def rows(self, number: int, names: list[str], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        """A row for each document, then one for each linked pair with its number of links. Documents name pairs by place."""
        place, pairs = pd.factorize(np.concatenate(self.links))
        kinds = [id_type, *[pa.int64()] * 4, pa.string()]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*self.documents), kinds)]
        links = lists(place, np.array([d[4] for d in self.documents]), pa.int32())
        documents = pa.StructArray.from_arrays([*columns, links], names)
        counted = [pa.array(np.arange(len(pairs)), pa.int32()), pa.array(pairs), pa.array(np.bincount(place, minlength=len(pairs)))]
        linked = pa.StructArray.from_arrays(counted, ["place", "pair", "times"])
        for document, link in ((documents, pa.nulls(len(documents), linked.type)), (pa.nulls(len(linked), documents.type), linked)):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(link), number)), document, link], ["block", "document", "linked"])


def link_counts(df: DataFrame, byte_bpe: str, piece_bpe: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How every text aligns, and how common its links are in all texts.

    A link is a pair of tokens that end together; the count of its two ids is the number of their links in the corpus.
    Columns: ``id_col``, n_a, n_b, n_groups, n_links, n_best (links whose count is the highest of their B id),
    count_sum (over the links) and groups_sha256, the digest of all groups as text. Null and empty texts, and texts that
    one side's tokens do not spell, have zeros and an empty digest. Repeated rows count each. Further columns are left out.
    """
    files = share_tokenizer(df, byte_bpe), share_tokenizer(df, piece_bpe)
    rows = df.select(id_col, text_col)
    id_field = f"`{id_col}` {dict(rows.dtypes)[id_col]}"
    names = [id_col, *(f.split()[0] for f in Block.FIELDS.split(", ")), "links"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, kind = TaskContext.get().partitionId() << 32, Block(), None
        for part in (s for batch in batches for s in slices(batch)):
            kind = part.schema.field(0).type
            block.add(part.column(0).to_pylist(), part.column(1).to_pylist(), tokenizers(*files))
            if block.characters >= BLOCK:
                yield from block.rows(number, names, kind)
                number, block = number + 1, Block()
        if block.documents:
            yield from block.rows(number, names, kind)

    # Block numbers come from partitions, so they must be written once before they are used twice.
    # Every document and pair is a row of its own: writers and readers of files hold many rows at once.
    document = f"document struct<{id_field}, {Block.FIELDS}, links array<int>>"
    done = stored(rows.mapInArrow(blocks, f"block long, {document}, linked struct<place int, pair long, times long>"))
    pairs = done.where("linked is not null").select("block", "linked.*")
    counts = stored(pairs.groupBy("pair").agg(F.sum("times").alias("count")))
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    # One row for each id of the second vocabulary at most.
    highest = F.broadcast(counts.groupBy(b_id.alias("b")).agg(F.max("count").alias("highest")))
    judged = counts.join(highest, b_id == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = pairs.join(judged, "pair").select(F.col("block").alias("within"), "place", "count", "best")

    def total(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        counted, best = np.zeros(pairs.num_rows, np.int64), np.zeros(pairs.num_rows, np.int64)
        place = pairs["place"].to_numpy()
        counted[place], best[place] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
        links, sizes = documents["links"].combine_chunks(), documents["n_links"].to_numpy()
        at, ends = links.flatten().to_numpy(), np.cumsum(sizes)
        sums = [np.append(0, np.cumsum(x[at])) for x in (best, counted)]
        made = [pa.array(s[ends] - s[ends - sizes]) for s in sums]
        own = [documents[c] for c in names[:-1]]
        return pa.table([*own[:-1], *made, own[-1]], [*names[:-2], "n_best", "count_sum", names[-2]])

    documents = done.where("document is not null").select("block", "document.*")
    *front, digest = Block.FIELDS.split(", ")
    schema = ", ".join([id_field, *front, "n_best long, count_sum long", digest])
    return documents.groupBy("block").cogroup(known.groupBy("within")).applyInArrow(total, schema)
