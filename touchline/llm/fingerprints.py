"""Document fingerprints that tell how two versions differ: invertible Bloom lookup sketches.

A paragraph is a line, or each 100 characters of a longer one. Its 64-bit digest goes into one cell
in each of three parts of a sketch; a cell keeps the number of its digests, their XOR and the XOR of
a checksum. Subtracting two sketches cancels what both versions share. A cell left with a single
digest gives it up; taking that digest out of its other cells frees more of them, until the sketch
is empty and all differing digests are known. Where that fails, the pair is tried again with a
larger sketch.

All expressions are Spark SQL functions. The cells of a document stay in one partition from the
first exchange on.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.steps import stored

PARTS = 3
#: Cells in each part of the sketch that serves as a document's fingerprint.
SMALL = 4
#: Passes over the parts before a sketch counts as failed.
PASSES = 2
#: A sketch that is compared has this many powers of two more cells than digests. Only filled cells are rows, so a wide
#: sketch costs no more than a narrow one, and nearly every digest is alone in its cell from the start.
SPARE = 6
#: Digests that one task compares; their cells fit in its memory.
DIGESTS_IN_TASK = 400_000
PARAGRAPH = r"[^\n]{1,100}"
CHECK = 99


def digests(text: Column) -> Column:
    """The distinct paragraph digests of a text; none for a null or empty text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0)), lambda p: F.xxhash64(p)))


def cell(digest: Column, part: int, cells: Column) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(part)), cells)


def fingerprint(found: Column) -> Column:
    """The small sketch of a set of digests as hex: count and XOR of each cell."""

    def one(part: int, at: int) -> Column:
        inside = F.filter(found, lambda d: cell(d, part, F.lit(SMALL)) == at)
        return F.concat(F.lpad(F.hex(F.size(inside) % 256), 2, "0"), F.lpad(F.hex(F.aggregate(inside, F.lit(0).cast("long"), lambda x, d: x.bitwiseXOR(d))), 16, "0"))

    return F.concat(*(one(part, at) for part in range(PARTS) for at in range(SMALL)))


def _signed(found: Column, sign: int) -> Column:
    return F.transform(found, lambda d: F.struct(d.alias("digest"), F.lit(sign).alias("n")))


def differing_digests(pairs: DataFrame, keys: list[str], first: str, second: str) -> DataFrame:
    """How many digests only the first and only the second set of each pair holds, by peeling the difference of their sketches.

    ``pairs`` has the unique ``keys`` and two digest sets. Pairs without a difference are left out.
    The result has the keys, ``only_first`` and ``only_second``.
    """
    in_all = pairs.agg(F.sum(F.size(first) + F.size(second))).first()[0] or 0
    # From here on, the rows of a document stay together: its cells need no further exchange.
    result, pairs = None, pairs.repartition(1 + in_all // DIGESTS_IN_TASK, keys[0])
    for attempt in count():
        size = F.greatest(F.lit(8), F.size(first) + F.size(second)).cast("double")
        cells = F.pow(F.lit(2.0), F.ceil(F.log2(size)) + SPARE + 2 * attempt).cast("long")
        each = pairs.select(*keys, cells.alias("cells"), F.explode(F.concat(_signed(F.col(first), 1), _signed(F.col(second), -1))).alias("d"))
        spread = F.array(*(F.struct(F.lit(part).alias("part"), cell(F.col("d.digest"), part, F.col("cells")).alias("cell")) for part in range(PARTS)))
        sketch = _summed(
            each.select(*keys, "cells", "d", F.explode(spread).alias("c"))
            .select(*keys, "cells", "c.part", "c.cell", F.col("d.n").alias("n"), F.col("d.digest").alias("x"), F.xxhash64("d.digest", F.lit(CHECK)).alias("check")),
            keys,
        )
        for turn in range(PASSES * PARTS):
            sketch = _peel(sketch, keys, turn % PARTS)
        part = F.col("part")
        done = stored(sketch.groupBy(*keys).agg(
            *(F.coalesce(F.sum(F.when(part == given, F.col("n"))), F.lit(0)).alias(name) for given, name in ((-1, "only_first"), (-2, "only_second"))),
            F.count(F.when(part >= 0, 1)).alias("stuck"),
        ))
        result = done.where("stuck = 0").drop("stuck") if result is None else result.union(done.where("stuck = 0").drop("stuck"))
        stuck = done.where("stuck > 0").select(*keys)
        if stuck.isEmpty():
            return result
        pairs = pairs.join(stuck, keys, "left_semi")


def _summed(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Add up cells and drop the empty ones. The parts -1 and -2 have one cell each: the number of digests that were given up."""
    return (
        cells.groupBy(*keys, "cells", "part", "cell").agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("check").alias("check"))
        .where("n != 0 or x != 0 or check != 0")
    )


def _peel(sketch: DataFrame, keys: list[str], part: int) -> DataFrame:
    """Take every digest that is alone in a cell of one part out of the whole sketch."""
    x, n = F.col("x"), F.col("n")
    alone = (F.col("part") == part) & (F.abs("n") == 1) & (F.col("check") == F.xxhash64("x", F.lit(CHECK))) & (F.col("cell") == cell(x, part, F.col("cells")))

    def row(at: Column, where: Column, number: Column, digest: Column = x, check: Column = F.col("check")) -> Column:
        return F.struct(at.cast("int").alias("part"), where.alias("cell"), number.cast("long").alias("n"), digest.alias("x"), check.alias("check"))

    none = F.lit(0).cast("long")
    out = [row(F.lit(p), cell(x, p, F.col("cells")), -n) for p in range(PARTS) if p != part]
    given = row(F.when(n > 0, -1).otherwise(-2), none, F.lit(1), none, none)
    moved = F.when(alone, F.array(given, *out)).otherwise(F.array(row(F.col("part"), F.col("cell"), n)))
    return _summed(sketch.select(*keys, "cells", F.explode(moved).alias("c")).select(*keys, "cells", "c.*"), keys)


def following(ids: DataFrame) -> DataFrame:
    """Add ``next`` to distinct ids: the next one in descending order; the first follows the last."""
    parts = stored(ids.repartitionByRange(F.desc("id")).withColumn("part", F.spark_partition_id()))
    inner = parts.withColumn("next", F.lead("id").over(Window.partitionBy("part").orderBy(F.desc("id"))))
    # One row for each partition: where the next one begins.
    heads = parts.groupBy("part").agg(F.max("id").alias("head"))
    order = Window.orderBy("part")
    heads = heads.select("part", F.coalesce(F.lead("head").over(order), F.min_by("head", "part").over(Window.partitionBy())).alias("head"))
    return inner.join(heads, "part").withColumn("next", F.coalesce("next", "head")).drop("part", "head")


def fingerprint_versions(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited text replaces the last half of the code points (rounded down) by the first as many of the next document
    in descending order of ids. The likeness of two fingerprints is the share of their
    paragraphs that both have; 1 for two texts without any. Null texts count as empty. Of rows with equal ids the one with the least hash of its
    text counts, and rows without an id are left out, as they have no place in the order.
    """
    docs = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    docs = docs.where("id is not null")
    half = F.floor(F.length("text") / 2).cast("int")
    halves = docs.groupBy("id").agg(F.min(F.struct(F.xxhash64("text"), half.alias("half"))).alias("one")).select("id", "one.half")
    links = following(halves).select(F.col("next").alias("id"), F.col("id").alias("to"), "half")
    only = F.row_number().over(Window.partitionBy("id").orderBy(F.xxhash64("text")))
    docs = docs.withColumn("_n", only).where("_n = 1").drop("_n")
    # The next document lends the head of its text and its digests, not the whole text.
    lent = docs.join(links, "id").select(F.col("to").alias("id"), "half", F.expr("substring(text, 1, half)").alias("head"), digests(F.col("text")).alias("following"))
    edited = F.concat(F.expr("substring(text, 1, length(text) - half)"), "head")
    versions = stored(
        docs.join(lent, "id").withColumn("edited", edited)
        .select(
            "id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("changed"), "following",
        )
        .withColumn("fingerprint", fingerprint(F.col("own"))).withColumn("edited_fingerprint", fingerprint(F.col("changed")))
    )
    pairs = versions.select("id", "own", F.posexplode(F.array("changed", "following")).alias("pair", "other"))
    apart = differing_digests(pairs, ["id", "pair"], "own", "other").groupBy("id").agg(*(
        F.sum(F.when(F.col("pair") == k, F.col("only_first") + F.col("only_second")).otherwise(0)).alias(name) for k, name in enumerate(("edited", "next"))
    ))

    def likeness(other: str, differing: str) -> Column:
        total, d = F.size("own") + F.size(other), F.coalesce(differing, F.lit(0))
        return F.when(total == 0, 1.0).otherwise((total - d) / total)

    sized = versions.join(apart, "id", "left")
    return sized.select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("changed", "edited").alias("near_edited"), likeness("following", "next").alias("near_next"),
    )
