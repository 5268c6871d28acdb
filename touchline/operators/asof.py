"""As-of joins: for each row the latest fact known at its date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_at: str, right_at: str, fact: str) -> DataFrame:
    """`left` with the column `fact` of the latest `right` row with the same key dated on or
    before `left_at`; NULL if there is none. On equal dates the highest fact counts, and
    facts that are NULL are ignored. A NULL `left_at` finds nothing.

    Both sides are put in one order per key, in which each row sees the last fact before
    it. No row is paired with others, however many dates a key has.
    """
    rows = left.select(F.col(key).alias("_key"), F.col(left_at).alias("_at"), F.struct(*left.columns).alias("_row"))
    facts = right.filter(F.col(fact).isNotNull()).select(F.col(key).alias("_key"), F.col(right_at).alias("_at"), F.col(fact).alias("_fact"))
    timeline = rows.unionByName(facts, allowMissingColumns=True)
    before = Window.partitionBy("_key").orderBy("_at", F.col("_row").isNotNull(), "_fact").rowsBetween(Window.unboundedPreceding, 0)
    known = timeline.withColumn("_fact", F.last("_fact", ignorenulls=True).over(before)).filter(F.col("_row").isNotNull())
    return known.select("_row.*", F.when(F.col("_at").isNotNull(), F.col("_fact")).alias(fact))
