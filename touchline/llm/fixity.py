"""Fixity audit of web archives: find damaged WARC records by comparing Merkle trees of two replicas.

Records are hashed, and the hashes of an ordered offset range of a file make a node. Ranges widen by
a constant factor from level to level, up to one root for a file. The audit compares roots and
descends only where they differ, so intact files cost one comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.steps import stored

#: Bytes of the offset range of the lowest nodes, and how many nodes make one of the next level.
RANGE = 1 << 16
FAN = 16
LEVELS = 6


def warc_record(url: Column, content: Column) -> Column:
    """A WARC/1.1 resource record for a page; null content is an empty block."""
    block = F.coalesce(content, F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nWARC-Block-Digest: sha256:"), F.sha2(block, 256), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), block, F.lit("\r\n\r\n").cast("binary"))


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", content_col: str = "html", pages_a_file: int = 2000) -> DataFrame:
    """Lay pages out as WARC files: columns file, offset, length, record_id, record.

    A file holds about ``pages_a_file`` records in the order of their ids, each at the offset where the one before ends.
    """
    files = max(1, -(-pages.count() // pages_a_file))
    records = pages.select(
        F.pmod(F.xxhash64(id_col), F.lit(files)).alias("file"), F.col(id_col).alias("record_id"), warc_record(F.col(url_col), F.col(content_col)).alias("record")
    ).withColumn("length", F.octet_length("record").cast("long"))
    before = Window.partitionBy("file").orderBy("record_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).select("file", "offset", "length", "record_id", "record")


def _leaves(records: DataFrame) -> DataFrame:
    """One hash for each record; records entered twice at one place count once."""
    return stored(records.select(
        F.coalesce(F.col("file").cast("string"), F.lit("")).alias("file"), F.coalesce("offset", F.lit(0)).cast("long").alias("offset"),
        F.sha2(F.coalesce("record", F.lit("").cast("binary")), 256).alias("hash"), F.octet_length("record").cast("long").alias("length"),
    ).distinct())


def _levels(leaves: DataFrame, width: int) -> list[DataFrame]:
    """The nodes (file, node, hash) of every level, lowest first; the last level has one root for each file."""
    found = []
    below = leaves.select("file", F.col("offset").alias("at"), "hash")
    for level in range(LEVELS + 1):
        node = F.lit(0).cast("long") if level == LEVELS else F.floor(F.col("at") / (width if level == 0 else FAN))
        children = F.array_sort(F.collect_list(F.struct("at", "hash")))
        below = below.groupBy("file", node.alias("at")).agg(F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["at"], c["hash"])), ","), 256).alias("hash"))
        found.append(below)
    return found


def differing_ranges(first: DataFrame, second: DataFrame, width: int) -> DataFrame:
    """Compare the trees over two sets of leaves (file, offset, hash) from the roots down, and return the lowest
    ranges of ``width`` offsets that differ: file and parent, the number of the range."""
    branches = None
    for level, (a, b) in reversed(list(enumerate(zip(_levels(first, width), _levels(second, width))))):
        if branches is not None:  # only the children of nodes that differ
            parent = F.lit(0).cast("long") if level == LEVELS - 1 else F.floor(F.col("at") / FAN)
            a, b = (x.withColumn("parent", parent).join(branches, ["file", "parent"], "left_semi").drop("parent") for x in (a, b))
        both = a.withColumnRenamed("hash", "a").join(b.withColumnRenamed("hash", "b"), ["file", "at"], "full")
        branches = stored(both.where(~F.col("a").eqNullSafe(F.col("b"))).select("file", F.col("at").alias("parent")))
    return branches


def audit(replica: DataFrame, other: DataFrame) -> DataFrame:
    """The records in which two replicas of an archive differ.

    Both have file, offset and record. The result has file, offset, length and hash in both replicas
    and ``damage``: changed, or missing from one of them (first_missing, second_missing). A null
    record counts as empty. Two equal or empty replicas give an empty result.
    """
    first, second = _leaves(replica), _leaves(other)
    branches = differing_ranges(first, second, RANGE)
    inside = F.floor(F.col("offset") / RANGE)
    a, b = (
        x.withColumn("parent", inside).join(branches, ["file", "parent"], "left_semi")
        .select("file", "offset", F.col("length").alias(f"{side}_length"), F.col("hash").alias(f"{side}_hash"))
        for x, side in ((first, "first"), (second, "second"))
    )
    damage = F.when(F.col("first_hash").isNull(), "first_missing").when(F.col("second_hash").isNull(), "second_missing").otherwise("changed")
    return a.join(b, ["file", "offset"], "full").where(~F.col("first_hash").eqNullSafe(F.col("second_hash"))).withColumn("damage", damage)


#: Neighbouring record ids that share one lowest node when two copies of an archive are compared.
IDS = 16


def write_warc(captures: DataFrame, folder: str) -> None:
    """Write captured pages as WARC files, one for each partition, without moving any record.

    Needs record_id, url, captured_at, status, html and sha256. Records are written as they are, also damaged ones: the
    digest in the header is the one taken at capture. Line breaks in header fields are escaped.
    """

    def field(name: str, value: str) -> Column:
        text = F.coalesce(F.col(value).cast("string"), F.lit(""))
        return F.concat(F.lit(f"{name}: "), F.replace(F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")))

    block = F.coalesce("html", F.lit(""))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: resource"), field("WARC-Record-ID", "record_id"), field("WARC-Target-URI", "url"),
        field("WARC-Date", "captured_at"), field("WARC-Block-Digest", "sha256"), field("X-Status", "status"), F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    # A record ends with two line breaks, which the writer puts after each row.
    captures.select(F.concat(head, F.lit("\r\n\r\n"), block).alias("value")).write.option("lineSep", "\r\n\r\n").text(folder)


def audit_copies(archive: DataFrame, replica: DataFrame) -> DataFrame:
    """The records of two copies of an archive that are damaged, missing or different.

    A record is intact if its content still has the checksum taken at capture. The result has record_id, the state of
    the record in each copy (intact, damaged, missing) and the columns that differ (null if a copy lacks the record). Rows
    without an id are left out, and equal rows count once. Null equals null, but not an empty text.

    Each record is hashed column by column where it is read. The trees over ranges of record ids, and all
    comparisons, use these digests.
    """
    columns = [c for c in archive.columns if c != "record_id"]

    def leaves(copy: DataFrame) -> DataFrame:
        digests = F.array(*(F.coalesce(F.sha2(F.col(c).cast("string").cast("binary"), 256), F.lit("")) for c in columns))
        intact = F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).eqNullSafe(F.col("sha256"))
        rows = copy.where("record_id is not null").select(F.lit("").alias("file"), F.col("record_id").alias("offset"), intact.alias("intact"), digests.alias("digests"))
        return stored(rows.distinct().withColumn("hash", F.sha2(F.array_join("digests", ",").cast("binary"), 256)))

    first, second = leaves(archive), leaves(replica)
    ranges = differing_ranges(first, second, IDS).withColumn("differs", F.lit(True))

    def suspects(copy: DataFrame, side: str) -> DataFrame:
        """Records in a range that differs, and those that are damaged, perhaps alike in both copies."""
        inside = copy.withColumn("parent", F.floor(F.col("offset") / IDS)).join(ranges, ["file", "parent"], "left")
        state = F.when(F.col("intact"), "intact").otherwise("damaged")
        return inside.where("differs or not intact").select(F.col("offset").alias("record_id"), state.alias(f"{side}_state"), F.col("digests").alias(side))

    both = suspects(first, "archive").join(suspects(second, "replica"), "record_id", "full")
    changed = F.zip_with("archive", "replica", lambda a, b: a != b)
    names = F.filter(F.zip_with(F.array(*map(F.lit, columns)), changed, lambda name, differs: F.when(differs, name)), lambda name: name.isNotNull())
    found = both.select(
        "record_id", *(F.coalesce(f"{side}_state", F.lit("missing")).alias(f"{side}_state") for side in ("archive", "replica")),
        F.when(F.col("archive").isNotNull() & F.col("replica").isNotNull(), F.array_join(names, ",")).alias("differences"),
    )
    return found.where("archive_state != 'intact' or replica_state != 'intact' or differences != ''")
