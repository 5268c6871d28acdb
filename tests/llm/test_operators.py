"""Corpus operators against plain versions, on small rows with odd cases. All texts and secrets are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.llm import (
    bpe,
    fingerprints,
    fixity,
    jobs,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    secrets,
    sharding,
    toxicity,
)

rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


LONG = prose(300)
PASSAGE = prose(110)
TEXTS = [
    LONG, LONG, LONG.replace(LONG.split()[150], "changed", 1), None, "", " \n\t ", "one", "one", "É tudo Σ ΑΣ <|endoftext|> 12½ 🙂", prose(6000),
    prose(40) + PASSAGE + prose(30), "é" * 7 + PASSAGE + prose(90), "x" * 1500, "\n".join([prose(9)] * 6),
]
ROWS = [(i, t, f"extra {i}") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    # A column whose name an operator also uses.
    return spark.createDataFrame(ROWS, "doc_id long, text string, spans string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_encoding_equals_the_library(docs, empty, tokenizer_file):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file)
    found = by_id(bpe.encode_texts(docs, tokenizer_file))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == b"".join(x.to_bytes(4, "little") for x in ids)
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(empty, tokenizer_file).count() == 0


def test_compatible_pairs_follow_the_merge_rule(tokenizer_file):
    coder = bpe.WordTrieEncoder(open(tokenizer_file, encoding="utf-8").read())
    for _ in range(3000):
        a, b = (rng.choice(list(coder.inner.values())[:4000]) for _ in "ab")
        pair = [coder.tokens[a], coder.tokens[b]]
        assert coder.compatible(a, b) == (coder.merge(list("".join(pair))) == pair)


def test_repeated_passages_equal_a_count_of_all_strings(docs, empty):
    raws = [(t or "").encode() for t in TEXTS]
    counts: dict[bytes, int] = {}
    for r in raws:
        for p in range(len(r) - 399):
            counts[r[p : p + 400]] = counts.get(r[p : p + 400], 0) + 1
    found = by_id(repeated_passages.remove_repeated_passages(docs))
    for i, r in enumerate(raws):
        gone = {p + k for p in range(len(r) - 399) if counts[r[p : p + 400]] > 1 for k in range(400)}
        assert found[i]["kept_bytes"] == bytes(b for k, b in enumerate(r) if k not in gone)
        assert sum(s["end"] - s["start"] for s in found[i]["removed"]) == len(gone)
        assert found[i]["spans"] == f"extra {i}"
    assert found[10]["removed"] and found[12]["removed"]
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_the_result_holds_what_stays_of_every_text(spark, tmp_path):
    start, end = prose(20), prose(25)
    # The last two are made up so that the repeated string ends within "é" and "è", which share their first byte.
    texts = [start + PASSAGE + end, PASSAGE, None, prose(50), "1é" + "y" * 450 + "é2", "3é" + "y" * 450 + "è4"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = by_id(jobs.cut_repeated_passages(spark, str(tmp_path)))
    assert [found[i]["text"] for i in range(6)] == [start + end, "", "", texts[3], "1\ufffd2", "3\ufffd4"]
    for i in range(4):
        assert found[i]["kept_sha256"] == hashlib.sha256(found[i]["text"].encode()).hexdigest()
        assert found[i]["n_removed"] == found[i]["n_bytes"] - len(found[i]["text"])


def test_repeated_words_equal_a_count_of_all_runs(spark):
    """Passages with other white space, and lengths that need two or three parts."""
    texts = [prose(30) + " " + PASSAGE + " " + prose(20), "\n ".join(PASSAGE.split()) + "x", prose(12), None, " ".join(["one two"] * 40), *(prose(70) for _ in range(20))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for length in (2, 3, 7, 50):
        words = [(t or "").split() for t in texts]
        runs = [tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1)]
        counts = {r: runs.count(r) for r in set(runs)}
        found = by_id(repeated_passages.remove_repeated_passages(docs, length=length, words=True))
        for i, w in enumerate(words):
            gone = {p + k for p in range(len(w) - length + 1) if counts[tuple(w[p : p + length])] > 1 for k in range(length)}
            assert found[i]["kept_bytes"].decode().split() == [x for k, x in enumerate(w) if k not in gone]
    with pytest.raises(ValueError):
        repeated_passages.remove_repeated_passages(docs, length=1, words=True)


@pytest.mark.parametrize("length", [12, 100, 300, 600])
def test_repeated_strings_of_other_lengths(spark, length):
    # Made-up texts that differ in the middle only, where a string's parts must still meet.
    base = prose(250)
    texts = [base, base[:700] + "#" + base[701:], prose(60) + base[100:450]]
    counts = {}
    for t in texts:
        for p in range(len(t) - length + 1):
            counts[t[p : p + length]] = counts.get(t[p : p + length], 0) + 1
    found = by_id(repeated_passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=length))
    for i, t in enumerate(texts):
        gone = {p + k for p in range(len(t) - length + 1) if counts[t[p : p + length]] > 1 for k in range(length)}
        assert found[i]["kept_bytes"].decode() == "".join(c for k, c in enumerate(t) if k not in gone)


def test_fingerprints_tell_versions_apart(docs, empty):
    found = by_id(fingerprints.fingerprint_versions(docs))

    def paragraphs(text):
        return set(re.findall(r"[^\n]{1,100}", text))

    texts = [t or "" for t in TEXTS]
    for i, text in enumerate(texts):
        following, half = texts[i - 1], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for other, near in ((edited, "near_edited"), (following, "near_next")):
            a, b = paragraphs(text), paragraphs(other)
            assert found[i][near] == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0)
    assert found[0]["fingerprint"] == found[1]["fingerprint"] != found[2]["fingerprint"]
    assert fingerprints.fingerprint_versions(empty).count() == 0


def test_found_digests_leave_the_sketch(spark, monkeypatch):
    """However many digests differ, little is left for the last passes."""
    sketches, summed = [], fingerprints._summed
    monkeypatch.setattr(fingerprints, "_summed", lambda *args: sketches.append(summed(*args)) or sketches[-1])
    pairs = spark.createDataFrame([(1, list(range(500)), list(range(100, 900))), (2, [7], [7])], "id long, own array<long>, other array<long>")
    assert [tuple(r) for r in fingerprints.differing_digests(pairs, ["id"], "own", "other").collect()] == [(1, 100, 400)]
    assert sketches[-1].count() == 2


def shingle_sets(texts, n=4):
    found = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        found.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    return found


def least_linked(sets):
    """The least index that links lead to, by comparing all pairs."""
    label = list(range(len(sets)))
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_equal_all_pairs(docs, empty):
    sets = shingle_sets(TEXTS)
    found = by_id(near_duplicates.near_duplicate_groups(docs, words=4))
    assert [found[i]["component_id"] for i in range(len(TEXTS))] == least_linked(sets)
    assert [found[i]["n_shingles"] for i in range(len(TEXTS))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_around_the_threshold(spark):
    """Copies with many or few changed words, some cut short: some are linked only by way of others, some not at all."""
    draw = random.Random(11)
    base, texts = prose(150).split(), []
    for _ in range(400):
        rate = draw.uniform(0, 0.08)
        words = [draw.choice(WORDS[:3]) if draw.random() < rate else w for w in base]
        texts.append(" ".join(words[: draw.randint(110, 150)]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(near_duplicates.near_duplicate_groups(table, words=4))
    expected = least_linked(shingle_sets(texts))
    assert len(set(expected)) > 10
    assert [found[i]["component_id"] for i in range(len(texts))] == expected


def test_components_follow_long_chains(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r["id"]: r["label"] for r in near_duplicates.components(chain).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_toxicity_learns_from_labels(spark):
    rows = [(i, prose(60) + (" you stupid clown " if i % 4 == 0 else " ") + prose(20), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 400"), model).collect()
    assert sum(r["predicted"] == r["toxic"] for r in scored) >= 0.95 * len(scored)
    odd = toxicity.score_toxicity(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert odd[0]["score"] == odd[1]["score"] and 0 <= odd[0]["score"] <= 1


def test_toxic_words_of_a_rare_language_are_learned(spark):
    # Made-up insults: one in a frequent language, one in a rare one, and one in copies of a single text.
    texts = [(f"{prose(60)} grumbal", 1) if i % 4 == 0 else (prose(60), 0) for i in range(800)]
    texts += [("zorvik bel dura", 1) if i % 4 == 0 else ("bel dura", 0) for i in range(60)]
    texts = [(f"{t} {prose(20)}", label) for t, label in texts]
    copied = f"{prose(200)} plinker"
    texts += [(f"{copied} {w}", 1) for w in WORDS[:15]]
    sample = spark.createDataFrame([(t, label, i) for i, (t, label) in enumerate(texts)], "text string, label int, place long")
    assert sorted(toxicity.learn_lexicon(sample)) == ["grumbal", "zorvik"]


def test_quality_counts_and_verdict(spark):
    good = [(i, ". ".join(prose(12).capitalize() for _ in range(8)), 1) for i in range(300)]
    bad = [(300 + i, "###$$ ".join(prose(90).upper().split()), 0) for i in range(100)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality_rules.fit_quality(table, table.where("doc_id % 2 = 0"))
    judged = quality_rules.judge_quality(table.where("doc_id % 2 = 1"), model).collect()
    assert all(r["kept"] == (r["quality"] == 1) for r in judged)
    line = "a b c d e f g h"
    odd = spark.createDataFrame([(None,), (f"{line}\n{line}\n#| é\n\n",)], "text string")
    empty, repeated = quality_rules.judge_quality(odd, model).collect()
    assert empty["n_words"] == 0 and empty["base_failed"] and not empty["kept"]
    assert [repeated[c] for c in quality_rules.COUNTS] == [18, 19, 2, 1, 16]


def test_short_words_are_counted_over_the_whole_text():
    at = list(quality_rules.STATISTICS).index("short_words")
    for text, share in (("at longer " * 400, 0.5), ("at longer longer longer " * 200, 0.25), ("", 0.0)):
        assert quality_rules.measure(text)[1][at] == share


def test_packing_places_every_piece_once(docs, empty, tokenizer_file):
    pieces = packing.pack(packing.cut_into_pieces(docs, tokenizer_file, capacity=512), capacity=512).toPandas()
    assert sorted(pieces.doc_id.unique()) == list(range(len(TEXTS)))
    for _, bin_ in pieces.sort_values("offset").groupby("sequence_id"):
        assert bin_.offset.tolist() == [0, *bin_.length.cumsum().tolist()[:-1]] and bin_.length.sum() <= 512
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 512) + 1
    assert packing.pack(packing.cut_into_pieces(empty, tokenizer_file)).count() == 0


def test_packed_sequences_hold_the_tokens_of_all_documents(docs, tokenizer_file):
    from tokenizers import Tokenizer

    packed = corpus_pipeline.pack_sequences(docs.sparkSession, docs, "").toPandas().sort_values(["doc_id", "piece"])
    library = Tokenizer.from_file(tokenizer_file)
    for i, pieces in packed.groupby("doc_id"):
        ids = np.frombuffer(b"".join(map(bytes, pieces.ids)), "<u4").tolist()
        assert ids == [*library.encode(TEXTS[i] or "", add_special_tokens=False).ids, 1]
        assert [zlib.crc32(p) for p in pieces.ids] == pieces.ids_crc32.tolist() and [len(p) // 4 for p in pieces.ids] == pieces.length.tolist()
    assert packed.doc_id.nunique() == len(TEXTS)


def test_packing_merges_the_last_sequences_of_all_blocks(spark, monkeypatch):
    """Three pieces fit in a sequence and leave a tenth of it free."""
    monkeypatch.setattr(packing, "BLOCK", 100)
    packed = packing.pack(spark.range(1200).selectExpr("id", "300L AS length"), capacity=1000).toPandas()
    assert sorted(packed.id) == list(range(1200)) and packed.sequence_id.nunique() == 400
    assert packed.groupby("sequence_id").length.sum().max() <= 1000


def test_documents_without_id_stay_and_repeated_ones_stay_once(spark):
    rows = [(1, LONG), (1, LONG), (2, LONG), (None, LONG), (None, None), (3, PASSAGE), (4, None), (4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, table, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted((rows[i] for i in (0, 3, 4, 5, 6)), key=str)


def test_secrets(spark):
    key = "".join(random.Random(3).choices(secrets.ALPHABET, k=40))  # drawn here, opens nothing
    text = f'é PassWord: "abc123", token=ab, AKIA{"Q7" * 8} and {"0a1b2c3d" * 3} or {key} in {"ordinary" * 4}'
    table = spark.createDataFrame([(text, 1), (None, 2), ("", 3)], "text string, spans int")
    first, *rest = secrets.find_secrets(table).withColumn("clean", secrets.redact(F.col("text"), F.col("spans"))).collect()
    found = [(secrets.KINDS[s["kind"]], text[s["start"] : s["end"]]) for s in first["spans"]]
    assert found == [("assign", 'PassWord: "abc123'), ("access", "AKIA" + "Q7" * 8), ("hex", "0a1b2c3d" * 3), ("random", key)]
    assert first["clean"] == f'é [secret]", token=ab, [secret] and [secret] or [secret] in {"ordinary" * 4}'
    assert [r["spans"] for r in rest] == [[], []]


def test_each_step_of_the_random_tests_is_computed_once(spark):
    key = "".join(random.Random(3).choices(secrets.ALPHABET, k=40))  # drawn here, opens nothing
    tokens = spark.createDataFrame([(t,) for t in (key, key, "=" * 30, "a" * 5000, "7" * 15 + "-" * 9, "", None)], "token string")
    found = tokens.select(secrets.surprise(F.col("token")).alias("surprise"))
    plan = found._jdf.queryExecution().analyzed().toString()
    assert (plan.count("regexp_replace("), plan.count("split(")) == (2, 1)
    first, second, *rest = [r["surprise"] for r in found.collect()]
    assert first == second > 10 and rest == [0.0] * 5


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(i, rng.randint(1, 500), i // 3) for i in range(4000)] + [(9000 + i, 300, 5000) for i in range(2000)]
    table = spark.createDataFrame(rows, "id long, size long, same long")
    shards = sharding.shard_by_bytes(table, "size", F.col("same"), F.col("id"), 4).toPandas()
    sums = shards.groupby("shard")["size"].sum()
    assert len(shards) == len(rows) and sums.max() < 1.03 * sums.min()
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in shards.groupby("shard"))
    assert sharding.shard_by_bytes(table.where("false"), "size", F.col("same"), F.col("id")).count() == 0


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://site.example/{i}", prose(50) if i % 7 else None) for i in range(500)], "page_id long, url string, html string")
    archive = fixity.archive_records(pages, pages_a_file=200).cache()
    # Two deliberate faults: a changed record and a lost one.
    replica = archive.where("record_id != 33").withColumn("record", F.when(F.col("record_id") == 120, F.lit("?").cast("binary")).otherwise(F.col("record")))
    places = {(str(r["file"]), r["offset"]): r["record_id"] for r in archive.collect()}
    found = {places[r["file"], r["offset"]]: r["damage"] for r in fixity.audit(archive, replica).collect()}
    assert found == {33: "second_missing", 120: "changed"}
    assert fixity.audit(archive, archive).count() == 0


def test_no_passage_of_fifty_words_is_left_twice(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").dropDuplicates(["text"])

    def repeated(df):
        counts: dict[tuple, int] = {}
        for r in df.collect():
            words = (r["text"] or "").split()
            for i in range(len(words) - 49):
                counts[tuple(words[i : i + 50])] = counts.get(tuple(words[i : i + 50]), 0) + 1
        return sum(n > 1 for n in counts.values())

    assert repeated(docs) > 0 == repeated(corpus_pipeline.cut_repeated_passages(spark, docs, sf001))
