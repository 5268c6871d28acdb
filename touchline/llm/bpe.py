"""Byte-pair encoding and decoding of whole texts by a walk over the trie of distinct words.

A word's encoding is a sequence of tokens in which every neighbouring pair is *compatible*:
merging the joined text of the pair gives back exactly that pair. So the encoding of a prefix is
settled by its last token alone, and the rest is the encoding of a shorter prefix. Sorted words
are a trie in depth-first order. The walk keeps the last token of every prefix on a stack, goes
back to the prefix that the next word shares, and goes on from there: a shared prefix is encoded
once, whatever the number of words below it.

The tokenizer file (the JSON format of the ``tokenizers`` library) must describe a byte-level
BPE with an end-of-word suffix, lower-cased text and no decoder; other files are refused.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

#: Words and token pairs that a worker remembers at most; a full memory starts anew.
MEMORY = 1_000_000

#: A rank beyond all merges.
NEVER = 1 << 60

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same pieces in lower-cased texts whose letters are all below U+0100, for the faster standard module.
NARROW_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼½¾]|[^ \t-\r\x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼½¾]+")


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Node:
    """The tokens that may end at a letter, by what precedes it: (length, id), longest first."""

    __slots__ = ("after", "final", "inner", "seen")

    def __init__(self, seen: str, inner: list[tuple[int, int]], final: list[tuple[int, int]]):
        self.seen, self.inner, self.final = seen, inner, final
        self.after: dict[str, Node] = {}


class WordTrieEncoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model, steps = spec["model"], [s["type"] for s in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["decoder"] or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("the tokenizer file must hold a lower-casing byte-level BPE with word ends and no decoder")
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.narrow = self.pieces.pattern == PIECES
        self.letters = dict(enumerate(byte_letters()))
        self.inner = {t: i for t, i in self.vocab.items() if not t.endswith(self.end)}
        self.final = {t[: -len(self.end)]: i for t, i in self.vocab.items() if t.endswith(self.end) and t != self.end}
        self.starts = {t[:i] for t in (*self.inner, *self.final) for i in range(len(t) + 1)}
        self.nodes: dict[str, Node] = {}
        self.known: dict[str, bytes] = {}
        self.fits: dict[int, bool] = {}
        self.parts = {a + b: (a, b) for a, b in self.ranks}
        self.edges: dict[tuple[int, bool], list[tuple[str, int]]] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """The plain definition: join the neighbours of lowest rank, leftmost first, until none is left."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        if token.endswith(self.end) and token != self.end:
            body = token[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def edge(self, token: int, left: bool) -> list[tuple[str, int]]:
        """The symbols that stand at one end of a token while it grows, each with the rank that ends it."""
        found = self.edges.get((token, left))
        if found is None:
            text, found = self.tokens[token], []
            if self.merge(self.symbols(text)) != [text]:
                raise KeyError(text)  # no text is ever encoded as this token
            until = NEVER
            while True:
                found.append((text, until))
                if text not in self.parts:
                    break
                text, until = self.parts[text][0 if left else 1], self.ranks[self.parts[text]]
            found.reverse()
            self.edges[token, left] = found
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether the joined text of both tokens is encoded as these two; left -1: the word's start.

        Both tokens grow by merges of rising rank. They stay apart unless the symbols that meet at
        their border can merge before either is taken up by its own token.
        """
        try:
            after = self.edge(right, left=True)
            before = self.edge(left, left=False) if left >= 0 else []
        except KeyError:
            return False
        i = k = 0
        while before:
            (a, a_ends), (b, b_ends) = before[i], after[k]
            joins = self.ranks.get((a, b), NEVER)
            if joins < a_ends and joins <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                break
            if a_ends <= b_ends:
                i += 1
            else:
                k += 1
        return True

    def node(self, seen: str) -> Node:
        """The node of the longest end of ``seen`` that begins some token."""
        while seen not in self.starts:
            seen = seen[1:]
        found = self.nodes.get(seen)
        if found is None:
            ends = [(len(seen) - i, seen[i:]) for i in range(len(seen))]
            found = self.nodes[seen] = Node(
                seen,
                [(n, self.inner[t]) for n, t in ends if t in self.inner],
                [(n, self.final[t]) for n, t in ends if t in self.final],
            )
        return found

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words in one depth-first walk over their trie."""
        letters, fits = self.letters, self.fits
        spelled = sorted((w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(letters), w) for w in words)
        # Of each prefix of the word at hand: its last token, where that begins, and the tokens that may end there.
        last, start, nodes = [-1], [0], [self.node("")]
        before = ""
        for word, text in spelled:
            n = len(word)
            depth, most = 0, min(len(before), n - 1, len(last) - 1)
            while depth < most and before[depth] == word[depth]:
                depth += 1
            del last[depth + 1 :], start[depth + 1 :], nodes[depth + 1 :]
            node = nodes[depth]
            for i in range(depth + 1, n + 1):
                letter = word[i - 1]
                node = node.after.get(letter) or node.after.setdefault(letter, self.node(node.seen + letter))
                for size, token in node.final if i == n else node.inner:
                    left = last[i - size]
                    pair = (left + 1) << 32 | token
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self.compatible(left, token)
                    if fit:
                        last.append(token)
                        start.append(i - size)
                        nodes.append(node)
                        break
                else:
                    raise ValueError(f"no encoding of {text!r}")
            ids, i = [], n
            while i:
                ids.append(last[i])
                i = start[i]
            ids.reverse()
            self.known[text] = struct.pack(f"<{len(ids)}I", *ids)
            last.pop(), start.pop(), nodes.pop()  # the last letter closed the word; as an inner letter it has another state
            before = word
        if len(fits) > MEMORY:
            fits.clear()

    def normalized(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        text = unicodedata.normalize("NFC", text)
        # A letter alone has no context, so a final sigma is lower-cased like any other.
        return "σ".join(part.lower() for part in text.split("Σ")) if "Σ" in text else text.lower()

    def split(self, text: str) -> list[str]:
        """The words and special tokens of a text, in order."""
        if self.split_special and "<" in text and len(parts := self.split_special.split(text)) > 1:
            return [w for p in parts for w in ([p] if p in self.special else self.split(p))]
        text = self.normalized(text)
        if self.narrow:
            try:
                text.encode("latin-1")
                return NARROW_PIECES.findall(text)
            except UnicodeEncodeError:
                pass
        return self.pieces.findall(text)

    def encode_batch(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text counts as empty."""
        known = self.known
        if not known:
            known.update((t, struct.pack("<I", i)) for t, i in self.special.items())
        some: list[list[str]] = []
        size = 0
        for k, text in enumerate(texts):
            some.append(self.split(text or ""))
            size += len(text or "")
            if size > 4_000_000 or k == len(texts) - 1:
                new = set().union(*some).difference(known)
                if len(known) + len(new) > MEMORY and len(known) > len(self.special):
                    known.clear()
                    known.update((t, struct.pack("<I", i)) for t, i in self.special.items())
                    new = set().union(*some).difference(known)
                self.learn(new)
                for words in some:
                    yield b"".join(map(known.__getitem__, words))
                some, size = [], 0

    def decode(self, ids: bytes) -> str:
        """The text of ids; a vocabulary without a decoder writes its tokens with spaces between."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def encoder_of(name: str) -> WordTrieEncoder:
    """One encoder for each worker process; the file was sent to every executor."""
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return WordTrieEncoder(f.read())


def share_tokenizer(df: DataFrame, tokenizer_file: str) -> str:
    """Send the tokenizer file to all executors, also later ones, and return its name there."""
    df.sparkSession.sparkContext.addFile(tokenizer_file)
    return tokenizer_file.rpartition("/")[2]


def encode_texts(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids and decoded text of every document: columns ``id_col``, ids (binary), decoded.

    ids holds little-endian unsigned 32-bit integers. A null or empty text has no ids and an empty
    decoded text. Repeated rows stay repeated, and further columns are left out.
    """
    return _encoded(df, tokenizer_file, id_col, text_col, ("ids binary", "decoded string"), lambda ids, coder: (ids, coder.decode(ids)))


def encoding_digests(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like encode_texts, but only the number of ids and the SHA-256 of ids and decoded text leave the worker."""

    def digest(ids: bytes, coder: WordTrieEncoder) -> tuple:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids).encode()).hexdigest()

    return _encoded(df, tokenizer_file, id_col, text_col, ("n_tokens bigint", "ids_sha256 string", "decoded_sha256 string"), digest)


def _encoded(df: DataFrame, tokenizer_file: str, id_col: str, text_col: str, fields: tuple[str, ...], make) -> DataFrame:
    name = share_tokenizer(df, tokenizer_file)
    rows = df.select(id_col, text_col)
    names = [id_col, *(f.split()[0] for f in fields)]
    kinds = [{"binary": pa.binary(), "string": pa.string(), "bigint": pa.int64()}[f.split()[1]] for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder_of(name)
        for batch in batches:
            made = [make(ids, coder) for ids in coder.encode_batch(batch.column(1).to_pylist())]
            columns = [pa.array([row[k] for row in made], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return rows.mapInArrow(run, f"`{id_col}` {dict(rows.dtypes)[id_col]}, {', '.join(fields)}")
