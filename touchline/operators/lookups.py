"""Lookup tables whose size is measured before they are broadcast.

A derived lookup (such as the names of clubs lacking one) grows with the data, so its
size is not known when the plan is built. `sized_lookup` stores it once in the
checkpoint folder, which also cuts its lineage, counts the stored rows and adds a
broadcast hint only when the count is within `max_rows`. `bounded_lookup` takes a
row bound proven from its inputs instead, which is cheaper to count than the lookup
itself. Above the bound the join stays a shuffle join, so a broadcast never carries
more than the bound allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.workspace import checkpoint_root

# About 50 bytes per (id, name) row: half a million rows stay near 25 MB per executor.
MAX_BROADCAST_ROWS = 500_000


def sized_lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, materialize: bool = True) -> DataFrame:
    """`df`, stored and counted; hinted for broadcast when it has at most `max_rows` rows.

    With `materialize=False` the table is only counted, for inputs already stored as
    files, whose count comes from file metadata.
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    return F.broadcast(df) if df.count() <= max_rows else df


def bounded_lookup(df: DataFrame, bound_inputs: list[DataFrame], max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`df`, hinted for broadcast when the summed row count of `bound_inputs` is within
    `max_rows`; the caller guarantees that `df` never has more rows than that sum.

    Only row counts of the inputs are needed, so their scans read no columns.
    """
    counted = bound_inputs[0].select(F.lit(1).alias("_one"))
    for extra in bound_inputs[1:]:
        counted = counted.unionByName(extra.select(F.lit(1).alias("_one")))
    return F.broadcast(df) if counted.count() <= max_rows else df
