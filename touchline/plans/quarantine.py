"""Quarantine: rows of the source tables that break a declared rule are set aside, so that
a refresh can go on with the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.operators.quality import mark_broken_rules
from touchline.sources.lake import Lake

#: Every table with a declared key, reference or domain.
CHECKED_TABLES = ("players", "clubs", "competitions", "appearances", "game_lineups", "game_events", "games", "club_games")
KINDS = ("key", "reference", "domain")
REPORT = "table_name string, total_rows bigint, clean_rows bigint, quarantined_rows bigint, key_errors bigint, reference_errors bigint, domain_errors bigint"


def breaking(kind: str) -> Column:
    """The number of rows that break at least one rule of a kind."""
    return F.count_if(F.exists("broken_rules", lambda rule: rule.startswith(kind)))


def quarantine_sources(spark: SparkSession, tables: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """Write the clean rows of each table to `clean.<table>` and the others, with the rules they
    break, to `quarantine.<table>`; report the rows of both and of each kind of error.

    Parents are looked up in the tables as given, so quarantining a row makes no other row bad.
    Errors are counted while the clean rows are written. A table is read again for its
    quarantined rows only if it has any.
    """
    report = []
    for table in CHECKED_TABLES:
        marked = mark_broken_rules(tables, table)
        sound = F.size("broken_rules") == 0
        seen = Observation()
        counted = marked.observe(seen, *(breaking(kind).alias(kind) for kind in KINDS))
        clean = lake.write(counted.filter(sound).drop("broken_rules"), "clean", table)
        errors = [seen.get[kind] for kind in KINDS]
        quarantined = lake.write(marked.filter(~sound if any(errors) else F.lit(False)), "quarantine", table)
        report.append((table, clean + quarantined, clean, quarantined, *errors))
    return spark.createDataFrame(report, REPORT)
