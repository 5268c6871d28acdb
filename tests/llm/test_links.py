"""Token alignment, lexical search and embedding groups against plain versions. All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import alignment, embedding_duplicates, jobs, lexical_search

rng = random.Random(8)
WORDS = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 9))) for _ in range(300)]


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


COPY = prose(60)
TEXTS = [
    COPY, COPY, None, "", " ", "one", "One ONE one-two", "É tudo Σ 12½ 🙂 日本語\t\n  x", "a <s> b <|endoftext|> c", "a ▁ b", "\0 zero",
    "x" * 3000, " " * 150_000 + "end", prose(40_000), *(prose(rng.randint(5, 200)) for _ in range(60)),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents, one row of them twice, with columns whose names the operators also use."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [*((i, t, "links", 1) for i, t in enumerate(TEXTS)), (0, COPY, "links", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, block string, query int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    asked = [(0, prose(30)), (1, COPY), (2, None), (3, "!?"), (4, "one ONE é"), (4, "absentterm"), (5, "x " * 40 + WORDS[0])]
    spark.createDataFrame(asked, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def rows_of(corpus, spark, table):
    return [tuple(r) for r in spark.read.parquet(f"{corpus}/{table}.parquet").select({"documents": "doc_id", "benchmark": "item_id"}[table], "text").collect()]


def ends(ids, pieces):
    """Token id by the byte after its last."""
    found, end = {}, 0
    for i in ids:
        end += len(pieces[i])
        found[end] = i
    return found


def test_alignment_equals_a_walk_over_all_tokens(spark, corpus):
    from tokenizers import Tokenizer

    files = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    pair, library = alignment.TokenizerPair(*files), Tokenizer.from_file(files[0])
    library.encode_special_tokens = True
    expected, links = [], []
    for i, text in rows_of(corpus, spark, "documents"):
        b = ends(pair.b.encode(text), pair.b_bytes) if text else {}
        if not text or b"".join(pair.b_bytes[t] for t in b.values()) != f" {text}".encode():
            expected.append((i, 0, 0, []))
            links.append([])
            continue
        a = ends(library.encode(" " + text, add_special_tokens=False).ids, pair.a_bytes)
        assert b"".join(pair.a_bytes[t] for t in a.values()) == f" {text}".encode()
        groups, start = [], 0
        for end in sorted(a.keys() & b.keys()):
            groups.append("|".join(",".join(str(t) for e, t in side.items() if start < e <= end) for side in (a, b)) if len(a) < 5000 else None)
            start = end
        expected.append((i, len(a), len(b), groups))
        links.append([(a[e], b[e]) for e in a if e in b])
    counts, highest = Counter(x for some in links for x in some), defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    wanted = sorted(
        (i, n_a, n_b, len(groups), len(some), sum(counts[x] == highest[x[1]] for x in some), sum(counts[x] for x in some),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups and None not in groups else "" if not groups else None)
        for (i, n_a, n_b, groups), some in zip(expected, links)
    )
    found = sorted(tuple(r) for r in jobs.align_documents(spark, corpus).collect())
    assert [f[:-1] for f in found] == [w[:-1] for w in wanted]
    assert all(w[-1] in (None, f[-1]) for f, w in zip(found, wanted))
    assert next(f for f in found if f[0] == 9)[1:] == (0,) * 6 + ("",)  # a text that the second tokenizer spells otherwise
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_counts(empty, *files).count() == 0


def test_alignment_stores_small_rows(spark, monkeypatch):
    """Rows that hold many documents would fill the memory of those who write and read them."""
    longest = []

    def stored(df):
        longest.append(df.select(F.max(F.length(F.to_json(F.struct("*"))))).first()[0])
        return keep(df)

    keep = alignment.stored
    monkeypatch.setattr(alignment, "stored", stored)
    docs = spark.createDataFrame([(i, prose(20)) for i in range(300)], "doc_id long, text string").coalesce(1)
    files = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    assert alignment.link_counts(docs, *files).count() == 300
    assert max(longest) < 2000


def test_overlaps_and_groups_of_tokens(spark, corpus):
    files = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    pair = alignment.TokenizerPair(*files)
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("length(text) < 2000 or text is null")
    for r in alignment.token_links(docs, *files).collect():
        a, b = (np.cumsum([0, *(len(pieces[i]) for i in ids)]) for ids, pieces in ((r["a"], pair.a_bytes), (r["b"], pair.b_bytes)))
        shared = {(i, k): min(a[i + 1], b[k + 1]) - max(a[i], b[k]) for i in range(len(a) - 1) for k in range(len(b) - 1)}
        assert {(o["a"], o["b"]): o["bytes"] for o in r["overlaps"]} == {k: n for k, n in shared.items() if n > 0}
        both = sorted(set(a[1:]) & set(b[1:]))
        assert r["a_group"] == np.searchsorted(both, a[1:]).tolist() and r["b_group"] == np.searchsorted(both, b[1:]).tolist()


def test_products_add_up_repeated_entries():
    draw = np.random.default_rng(4)
    left, right = draw.random((30, 20)) < 0.3, draw.random((20, 25)) < 0.3
    rows = [alignment.Rows(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1]) for m in (left, right)]
    dense = np.zeros((30, 25), int)
    i, k, n = alignment.product(*rows, 25)
    dense[i, k] = n
    assert (dense == left.astype(int) @ right.astype(int)).all()


def plain_search(docs, queries, k=20):
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})

    def terms(text):
        return [t.translate(lower) for t in re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")]

    held = [(i, c) for i, text in docs if (c := Counter(terms(text)))]
    length, found_in = sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    out = []
    for q, text in queries:
        weights = [(t, math.floor(1000 * math.log((2 * len(held) + 2) / (2 * found_in[t] + 1)))) for t in terms(text)]
        scores = []
        for i, c in held:
            m = 100 - 25 + 25 * c.total() * len(held) // length
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, w in weights), i))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(heapq.nsmallest(k, (x for x in scores if x[0] < 0)), 1)]
    return sorted(out)


def test_search_equals_scoring_all_documents(spark, corpus):
    expected = plain_search(rows_of(corpus, spark, "documents"), rows_of(corpus, spark, "benchmark"))
    assert sorted(tuple(r) for r in jobs.search_benchmark_items(spark, corpus).collect()) == expected
    docs, queries = (spark.read.parquet(f"{corpus}/{t}.parquet") for t in ("documents", "benchmark"))
    assert lexical_search.search(docs.where("false"), queries).count() == lexical_search.search(docs, queries.where("false")).count() == 0


def test_bounds_are_never_below_scores():
    counts = [Counter(lexical_search.terms(t)) for t in TEXTS if lexical_search.terms(t)]
    asked = [Counter(rng.choices(WORDS, k=25)) for _ in range(300)]
    questions = lexical_search.Questions([{t.encode(): 999 * n for t, n in q.items()} for q in asked], len(counts), sum(c.total() for c in counts))
    sets = [np.concatenate([lexical_search.elements(lexical_search.hashed([t for t in c if c[t] >= n]), n) for n in lexical_search.LEVELS]) for c in counts]
    width = 12 * max(map(len, sets))
    bounds = lexical_search.Bounds(questions).of(np.array([c.total() for c in counts]), width, lexical_search.slices(sets, width).tobytes())
    scores = np.array([[questions.score(q, c, questions.norm(c.total())) for c in counts] for q in range(300)])
    assert (bounds >= scores).all()
    assert np.median(bounds[scores > 0] / scores[scores > 0]) < 1.5


def plain_groups(rows, cosine=0.93):
    """Links and least reachable id of every row, by comparing all pairs."""
    units = {}
    for i, v, label in rows:
        if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v):
            v = np.array(v) / np.abs(v).max()
            units[i] = (label, v / np.linalg.norm(v))
    near = {i: [k for k, (m, w) in units.items() if k != i and m == label and len(w) == len(v) and v @ w >= cosine] for i, (label, v) in units.items()}
    least = {i: i for i, *_ in rows}
    while any(least[k] < least[i] for i in near for k in near[i]):
        for i in near:
            least[i] = min([least[i], *(least[k] for k in near[i])])
    return sorted((i, len(near.get(i, [])), least[i], least[i] == i) for i, *_ in rows)


def test_embedding_groups_equal_all_pairs(spark, tmp_path):
    draw = np.random.default_rng(6)
    centres = draw.standard_normal((30, 24))
    rows = [(i, (centres[draw.integers(30)] + draw.standard_normal(24) * draw.choice([0.02, 0.1])).tolist(), int(draw.integers(2))) for i in range(2500)]
    # One label with many equal vectors, and one cell larger than a block.
    rows += [(3000 + i, centres[0].tolist(), 5) for i in range(300)]
    rows += [(4000 + i, (centres[1] + draw.standard_normal(24) * 0.01).tolist(), 6) for i in range(2100)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0] * 3, [1e-300] * 24, [1e300] * 24]
    rows += [(9000 + i, v, 5) for i, v in enumerate(odd)] + [(9100, centres[0].tolist(), None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = sorted(tuple(r) for r in jobs.group_embeddings(spark, str(tmp_path)).collect())
    expected = plain_groups([r for r in rows if r[2] != 6])
    assert [f for f in found if not 4000 <= f[0] < 9000] == expected
    assert [f for f in found if 4000 <= f[0] < 9000] == [(4000 + i, 2099, 4000, i == 0) for i in range(2100)]
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert embedding_duplicates.embedding_groups(empty).count() == 0


def test_pairs_at_the_threshold_are_found(spark):
    """Pairs with a cosine just above the least one, among enough others that cells and tables are needed."""
    draw = np.random.default_rng(9)
    x = draw.standard_normal((3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = draw.standard_normal((3000, 64))
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    near = 0.931 * x + math.sqrt(1 - 0.931**2) * y
    rows = [(2 * i + k, v.tolist(), "one") for i, pair in enumerate(zip(x, near)) for k, v in enumerate(pair)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").repartition(4)
    assert embedding_duplicates.embedding_groups(df).where("n_links = 1").count() >= 0.95 * len(rows)

