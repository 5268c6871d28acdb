"""Quarantine, refreshes that build on each other, publishing and the options of database
reads. All rows are made up by the tests or taken from the test tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows_equal
from tests.conftest import duck_for
from touchline.operators import names, quality
from touchline.plans import jobs, quarantine, refresh, warehouse
from touchline.schemas import PRIMARY_KEYS
from touchline.sources.jdbc import read_options
from touchline.sources.lake import Lake
from touchline.sources.tables import read_source, read_sources

REFERENCES = {
    "appearances": ["game_id NOT IN (SELECT game_id FROM games)", "player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL)",
                    "competition_id NOT IN (SELECT competition_id FROM competitions WHERE competition_id IS NOT NULL)"],
    "games": ["competition_id NOT IN (SELECT competition_id FROM competitions WHERE competition_id IS NOT NULL)",
              "home_club_id NOT IN (SELECT club_id FROM clubs WHERE club_id IS NOT NULL)", "away_club_id NOT IN (SELECT club_id FROM clubs WHERE club_id IS NOT NULL)"],
}
DOMAINS = {"club_games": "hosting NOT IN ('Home', 'Away')", "competitions": "is_major_national_league NOT IN ('true', 'false')"}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_quarantine_splits_every_table(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck_for(root)
    report = {r.table_name: r for r in jobs.quarantine_sources(spark, root).collect()}
    assert tuple(report) == quarantine.CHECKED_TABLES
    for table, r in report.items():
        k = PRIMARY_KEYS.get(table)
        key = f"({k} IS NULL OR {k} IN (SELECT {k} FROM {table} GROUP BY {k} HAVING count(*) > 1))" if k else "false"
        reference = " OR ".join(f"coalesce({c}, false)" for c in REFERENCES.get(table, ["false"]))
        domain = f"coalesce({DOMAINS.get(table, 'false')}, false)"
        counts = con.sql(f"SELECT count(*), count(*) FILTER (NOT ({key} OR {reference} OR {domain})), count(*) FILTER ({key} OR {reference} OR {domain}), "
                         f"count(*) FILTER ({key}), count(*) FILTER ({reference}), count(*) FILTER ({domain}) FROM {table}").fetchall()[0]
        assert tuple(r)[1:] == counts
        clean, bad = spark.table(f"`clean`.`{table}`"), spark.table(f"`quarantine`.`{table}`")
        assert (clean.count(), bad.count()) == counts[1:3] and bad.filter("size(broken_rules) = 0").isEmpty()
        assert_rows_equal([tuple(x) for x in clean.union(bad.drop("broken_rules")).collect()], con.sql(f"SELECT * FROM {table}").fetchall())


def test_a_table_is_not_shuffled_to_mark_its_few_broken_rows(spark):
    # Made-up rows: a repeated and a NULL key, an unknown player, and two rows that are alike.
    rows = [("a", 1, 1, "L"), ("a", 2, 1, "L"), (None, 1, 1, "L"), ("b", 1, 9, "L"), ("c", None, None, None), ("d", 1, 1, "L")]
    tables = {
        "appearances": spark.createDataFrame([*rows, rows[0]], "appearance_id string, game_id long, player_id long, competition_id string"),
        "games": spark.createDataFrame([(1,), (1,), (2,)], "game_id long"), "players": spark.createDataFrame([(1,), (None,)], "player_id long"),
        "competitions": spark.createDataFrame([("L",)], "competition_id string"),
    }
    marked = quality.mark_broken_rules(tables, "appearances")
    assert "Exchange hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
    key, player = "key appearances.appearance_id", "reference appearances.player_id->players.player_id"
    found = sorted((r.appearance_id or "", r.broken_rules) for r in marked.collect())
    assert found == [("", [key]), ("a", [key]), ("a", [key]), ("a", [key]), ("b", [player]), ("c", []), ("d", [])]


def test_sound_keys_are_told_by_their_hashes(spark, monkeypatch):
    def keyed(rows):
        return {t: spark.createDataFrame(rows if t == "appearances" else [("1",)], f"{k} string") for t, k in PRIMARY_KEYS.items()}

    counted, check = [], quality.check_unique_keys
    monkeypatch.setattr(quality, "check_unique_keys", lambda tables: counted.append({df.dtypes[0][1] for df in tables.values()}) or check(tables))
    refresh.assert_keys(keyed([("1",), ("",)]))
    assert counted == [{"bigint"}]
    for rows in ([("1",), (None,)], [("",), ("",)]):
        with pytest.raises(refresh.KeyViolation):
            refresh.assert_keys(keyed(rows))


def test_fetched_names_are_taken_as_given(spark):
    # Made-up clubs: 1 is cached, 2 has a page, 3 has neither.
    games = spark.createDataFrame([("GB1", 1, 2, None, ""), ("GB1", 3, 1, "", "One")], "competition_id string, home_club_id long, away_club_id long, home_club_name string, away_club_name string")
    cache = spark.createDataFrame([(1, "One"), (7, "Seven")], "club_id long, club_name string")
    pages = spark.createDataFrame([(2, 200, '<meta property="og:title" content="Two">')], "club_id long, status int, html string")
    fetched = names.new_names_for_cache(games, cache, pages)
    for found in (names.silver_club_names(games, cache, pages), names.silver_club_names(games, cache, pages.where("false"), fetched=fetched)):
        assert sorted(map(tuple, found.collect())) == [(1, "One"), (2, "Two")]


def test_the_next_refresh_knows_the_names_found_before(spark, sf0001, tmp_path):
    tables = read_sources(spark, sf0001, refresh.DELIVERED)
    pages, cache = tables["club_pages"], read_source(spark, sf0001, "name_cache").where("false")
    deliveries = [tables, tables | {"club_pages": pages.where("false")}]
    report = refresh.refresh_deliveries(spark, deliveries, str(tmp_path / "lake"), cache).collect()
    runs = [{(r.layer, r.table_name): r.row_count for r in report if r.run == run} for run in (1, 2)]
    assert len(runs[0]) == 25 and runs[0] == runs[1] and runs[0]["silver", "silver_club_names"] > 0
    saved = spark.table("`cache`.`name_cache`")
    assert saved.count() == runs[0]["silver", "silver_club_names"]
    # Without the saved cache, no page means no name.
    alone = refresh.refresh_delivery(spark, deliveries[1], Lake(spark, str(tmp_path / "lake")), cache).collect()
    assert {r.table_name: r.row_count for r in alone}["silver_club_names"] == 0


def test_silver_club_names_save_the_cache(spark, sf0001):
    names = {tuple(r) for r in jobs.silver_club_names(spark, sf0001).collect()}
    old = {tuple(r) for r in read_source(spark, sf0001, "name_cache").collect()}
    assert {tuple(r) for r in spark.table("`cache`.`name_cache`").collect()} == old | names


def test_a_mismatch_in_one_table_publishes_none(spark, tmp_path):
    tables = {t: spark.createDataFrame([(1, t)], "id int, name string") for t in ("one", "two")}
    root = str(tmp_path / "published")
    assert warehouse.publish_tables(spark, tables, root, "two_phases") == {"one": 1, "two": 1}
    more = {"one": tables["one"].union(tables["one"]), "two": tables["two"].drop("name")}
    with pytest.raises(warehouse.ColumnMismatch):
        warehouse.publish_tables(spark, more, root, "two_phases")
    assert spark.table("two_phases.one").count() == 1


def test_a_query_can_be_read_in_ranges():
    options = read_options("jdbc:x", " SELECT a FROM t; ", {"user": "me"}, "a", 0, 100, 8)
    assert options == {
        "url": "jdbc:x", "dbtable": "(SELECT a FROM t) extracted", "user": "me",
        "partitionColumn": "a", "lowerBound": "0", "upperBound": "100", "numPartitions": "8",
    }
    assert read_options("jdbc:x", "t") == {"url": "jdbc:x", "dbtable": "t"}
    with pytest.raises(ValueError):
        read_options("jdbc:x", "t", partition_column="a")
