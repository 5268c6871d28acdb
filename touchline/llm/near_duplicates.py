"""Groups of near-duplicate documents by min-max hashing.

Words are lower-cased (A-Z) runs of characters other than ASCII white space; a document is the set
of its word shingles. Each hash function gives two signature values, the least and the greatest
hash of the set, so 64 functions fill 128 values. Bands of four values gather candidates. Links are
then confirmed on the full sets.

Within a candidate bucket not all pairs are compared. Members are held against a pivot, so a bucket of
mutual copies costs one comparison for each member. Documents of buckets that still span several
groups are then gathered by their rarest shingles, where a bound on the common part rules out most
pairs, and are held against more and more pivots until no link that could join two groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.steps import stored

FUNCTIONS = 64
BAND = 4
#: Odd factors of the hash functions.
FACTORS = np.random.default_rng(7).integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words; a shorter text is one run."""
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    size = min(words, len(parts))
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    n = len(parts) - size + 1
    key = np.full(n, size, np.uint64)
    for j in range(size):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25) + h[j : j + n]
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(key ^ (key >> np.uint64(32)))


def bands(hashes: np.ndarray) -> np.ndarray:
    """One key for each band of the min-max signature."""
    low, high = np.full(FUNCTIONS, ~np.uint64(0)), np.zeros(FUNCTIONS, np.uint64)
    for i in range(0, len(hashes), 2048):
        values = FACTORS[:, None] * hashes[None, i : i + 2048]
        low, high = np.minimum(low, values.min(axis=1)), np.maximum(high, values.max(axis=1))
    rows = np.concatenate([low, high]).reshape(-1, BAND)
    key = np.arange(len(rows), dtype=np.uint64)
    for j in range(BAND):
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25) + rows[:, j]
    return (key ^ (key >> np.uint64(31))).view(np.int64)


def _profiles(df: DataFrame, words: int) -> DataFrame:
    """id, n_shingles, digest of the set, band keys; the digest of an empty set is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = (shingles(t or "", words) for t in b.column(1).to_pylist())
            made = [(len(s), xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None, bands(s) if len(s) else None) for s in sets]
            n, digest, keys = zip(*made) if made else ((), (), ())
            columns = [pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([b.column(0), *columns], ["id", "n_shingles", "digest", "bands"])

    return df.mapInArrow(run, f"id {dict(df.dtypes)['id']}, n_shingles long, digest binary, bands array<long>")


def _sets(df: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The full shingle set of every wanted id (columns id and digest)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                b = whole.slice(i, 500)
                found = [shingles(t or "", words) for t in b.column(1).to_pylist()]
                same = [xxhash.xxh3_128_digest(s.tobytes()) == d for s, d in zip(found, b.column(2).to_pylist())]
                hashes = pa.array([s.view(np.int64) if ok else None for s, ok in zip(found, same)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([b.column(0), hashes], ["id", "hashes"])

    kind = dict(df.dtypes)["id"]
    return df.join(wanted, "id").select("id", "text", "digest").mapInArrow(run, f"id {kind}, hashes array<long>").where("hashes is not null")


def components(links: DataFrame) -> DataFrame:
    """The least id that every linked id can reach: columns id, label. ``links`` has a and b."""
    both = stored(links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a")))
    labels = stored(both.groupBy("id").agg(F.least("id", F.min("other")).alias("label")))
    while True:
        near = both.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("label").alias("near"))
        step = labels.join(near, "id").select("id", F.col("label").alias("was"), F.least("label", "near").alias("via"))
        # Follow the label's own label, so that long chains shorten by half each time.
        jump = labels.select(F.col("id").alias("via"), F.col("label").alias("far"))
        new = stored(step.join(jump, "via").select("id", "was", F.least("via", "far").alias("label")))
        labels = new.select("id", "label")
        if new.where("label < was").isEmpty():
            return labels


def _open(members: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Members, with their labels, of the buckets that hold several groups.

    ``room`` is the most shingles a member can share with others of its bucket. That bounds the size of a partner,
    and members for whom no partner in the bucket has a fitting size are left out.
    """
    reach = (100 + percent) * F.col("room") - percent * F.col("size")
    current = members.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    several = current.groupBy("bucket").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.min("size").alias("least_size"), F.max(reach).alias("most_reach")
    ).where("low < high")
    fits = (reach >= percent * F.col("least_size")) & (percent * F.col("size") <= F.col("most_reach"))
    return current.join(several, "bucket").where(fits).select(*members.columns, "label")


def _rare_shingles(sets: DataFrame, wanted: DataFrame, percent: int) -> DataFrame:
    """Each wanted document in the buckets of its rarest shingles.

    All documents order their shingles alike, the rarest first. If two are linked, the first shingle that they share
    comes early enough in both that what follows can still make up the common part.
    """
    each = stored(sets.join(wanted, "id").select("id", "size", F.explode("hashes").alias("bucket")))
    found_in = each.groupBy("bucket").agg(F.count("*").alias("documents"))
    order = Window.partitionBy("id").orderBy("documents", "bucket")
    placed = each.join(found_in, "bucket").withColumn("room", F.col("size") + 1 - F.row_number().over(order))
    return placed.where((100 * F.col("room") >= percent * F.col("size")) & (F.col("documents") > 1)).select("bucket", "id", "size", "room")


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Every row's id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their shingle sets share at least ``percent`` % of their union.
    component_id is the least id that links lead to, the own id included; kept marks that document.
    Null texts and texts without words link to nothing. Rows with a null id are never linked and get a null
    component. Rows with equal ids and texts are copies of each other and get equal results.
    """
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiles = stored(_profiles(docs, words))
    # Equal sets are one node, named by its least id.
    nodes = profiles.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("id"))
    # A band key that only one node has gathers nobody; these keys go before rows are joined to them.
    keyed = profiles.join(nodes, ["id", "digest"]).select("id", "digest", F.explode("bands").alias("bucket")).dropDuplicates(["id", "bucket"])
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keyed.join(shared, "bucket").select("bucket", "id", "digest"))
    sets = stored(_sets(docs, members.select("id", "digest").distinct(), words).dropDuplicates(["id"]).withColumn("size", F.size("hashes").cast("long")))
    members = members.join(sets.select("id", "size"), "id").select("bucket", "id", "size", F.col("size").alias("room"))
    labels = sets.select("id", F.col("id").alias("label"))
    for step in count():
        open_members = stored(_open(members, labels, percent))
        if step == 1:
            open_members = stored(_open(stored(_rare_shingles(sets, open_members.select("id").distinct(), percent)), labels, percent))
        if open_members.isEmpty():
            break
        # Drawn by a hash, pivots differ from bucket to bucket, so that one round holds a member against many of its group.
        part = F.pmod(F.xxhash64("id", F.lit(step)), F.lit(16 ** max(0, step - 1))).alias("part")
        drawn = F.struct(F.xxhash64("id", "bucket").alias("draw"), *(F.col(c).alias(f"pivot_{c}") for c in ("id", "label", "size", "room")))
        pivots = open_members.groupBy("bucket", part).agg(F.min(drawn).alias("p")).select("bucket", "p.*").drop("draw")
        fits = (100 + percent) * F.least("room", "pivot_room") >= percent * (F.col("size") + F.col("pivot_size"))
        pairs = (
            open_members.join(pivots, (open_members["bucket"] == pivots["bucket"]) & (F.col("label") != F.col("pivot_label")) & fits)
            .select(F.least("id", "pivot_id").alias("a"), F.greatest("id", "pivot_id").alias("b")).distinct()
        )
        left, right = (sets.select(F.col("id").alias(k), F.col("hashes").alias(f"{k}_set")) for k in "ab")
        common = F.size(F.array_intersect("a_set", "b_set")).cast("long")
        union = F.size("a_set") + F.size("b_set") - common
        links = stored(pairs.join(left, "a").join(right, "b").where(100 * common >= percent * union).select("a", "b"))
        # Links join whole groups, so only the labels of their ends go on.
        a_label, b_label = (labels.select(F.col("id").alias(k), F.col("label").alias(f"{k}_label")) for k in "ab")
        ends = links.join(a_label, "a").join(b_label, "b").select(F.col("a_label").alias("a"), F.col("b_label").alias("b")).distinct()
        merged = components(ends).select(F.col("id").alias("label"), F.col("label").alias("low"))
        labels = stored(labels.join(merged, "label", "left").select("id", F.coalesce("low", "label").alias("label")))
        # A pivot has met every other group of its bucket.
        members = open_members.drop("label").join(pivots.select("bucket", F.col("pivot_id").alias("id")), ["bucket", "id"], "left_anti")
    groups = nodes.join(labels, "id", "left").select("digest", F.coalesce("label", "id").alias("label"))
    group = F.when(F.col("id").isNotNull(), F.coalesce("label", "id"))
    return profiles.join(groups, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", group.alias("component_id"), (F.col("id") == group).alias("kept")
    )
