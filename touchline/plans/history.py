"""The past states of a table that is delivered whole each time.

Deliveries are numbered from 1. A version is a row that stays the same over consecutive
deliveries. Versions that ended are written once and never touched again. Only those of the
newest delivery are compared with the next one, so a delivery costs as much as the
table is large, however long its history is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.lake import Lake

LAYER = "history"


class TableHistory:
    """The history of one table, kept in a lake."""

    def __init__(self, lake: Lake, name: str):
        self.lake, self.name = lake, name

    def _current(self, delivery: int) -> DataFrame:
        return self.lake.read(LAYER, f"{self.name}_current_{delivery}")

    def _ended(self, delivery: int) -> DataFrame:
        """The versions that delivery `delivery` was the last to hold."""
        return self.lake.read(LAYER, f"{self.name}_ended_{delivery}")

    def add(self, delivered: DataFrame, delivery: int) -> None:
        """Add a delivery to what the one before left. Taking the newest one again, whole or after
        a run that broke off, gives the same history. Repeated rows count once."""
        columns = delivered.columns
        rows = delivered.withColumns({"valid_from": F.lit(delivery).cast("bigint"), "_delivered": F.lit(True)})
        if delivery > 1:
            rows = rows.unionByName(self._current(delivery - 1).withColumn("_delivered", F.lit(False)))
        # Grouping takes NULLs as equal and compares every column.
        versions = rows.groupBy(*columns).agg(F.min("valid_from").alias("valid_from"), F.bool_or("_delivered").alias("_delivered"))
        if delivery > 1:
            self.lake.write(versions.filter("NOT _delivered").drop("_delivered"), LAYER, f"{self.name}_ended_{delivery - 1}")
        self.lake.write(versions.filter("_delivered").drop("_delivered"), LAYER, f"{self.name}_current_{delivery}")

    def versions(self, newest: int, since: int = 1) -> DataFrame:
        """All versions with `valid_from` and `valid_to` (NULL if the newest delivery has them);
        with `since`, those that some delivery from then on had."""
        ended = [self._ended(k).withColumn("valid_to", F.lit(k).cast("bigint")) for k in range(since, newest)]
        return reduce(DataFrame.unionByName, ended, self._current(newest).withColumn("valid_to", F.lit(None).cast("bigint")))

    def as_of(self, delivery: int, newest: int) -> DataFrame:
        """The whole table as a delivery had it."""
        return self.versions(newest, since=delivery).filter(F.col("valid_from") <= delivery).drop("valid_from", "valid_to")


def keep_history(lake: Lake, name: str, deliveries: list[DataFrame]) -> DataFrame:
    """Take deliveries in turn and return all versions. The table as of each delivery becomes
    the view `<name>_as_of_<delivery>`."""
    history = TableHistory(lake, name)
    for k, delivered in enumerate(deliveries, 1):
        history.add(delivered, k)
    for k in range(1, len(deliveries) + 1):
        history.as_of(k, len(deliveries)).createOrReplaceTempView(f"{name}_as_of_{k}")
    return history.versions(len(deliveries))
