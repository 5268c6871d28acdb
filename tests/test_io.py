"""Sources and sinks: CSV exports, the name-cache file, lake tables, the refresh,
the warehouse and the partitioned matches, checked by exact round trips."""

from __future__ import annotations

import datetime
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from touchline.plans import refresh, warehouse
from touchline.plans.layers import GOLD_TABLES, MODELS, SILVER_TABLES, Layers
from touchline.schemas import BRONZE_TABLES
from touchline.sources.csv import load_csv_inferred, load_csv_typed
from touchline.sources.lake import Lake, read_partitions
from touchline.sources.name_cache import import_name_cache
from touchline.sources.tables import read_source


def rows(df):
    return [tuple(r) for r in df.collect()]


def csv_field(v):
    if v is None:
        return ""
    if isinstance(v, datetime.date):
        v = v.isoformat()
    return '"' + str(v).replace('"', '""') + '"'


def write_games_csv(src: str, path) -> None:
    t = pq.read_table(f"{src}/games.parquet")
    with open(path, "w", encoding="utf-8") as out:
        out.write(",".join(f'"x{i}"' for i in range(t.num_columns)) + "\n")
        for r in t.to_pylist():
            out.write(",".join(csv_field(v) for v in r.values()) + "\n")


def test_csv_round_trip_with_null_blanks(spark, odd, tmp_path):
    path = tmp_path / "games.csv"
    write_games_csv(odd, path)
    loaded = load_csv_typed(spark, str(path), "games", blanks="null")
    assert loaded.schema == read_source(spark, odd, "games").schema
    assert_rows_equal(rows(loaded), rows(read_source(spark, odd, "games")))


def test_csv_blank_policy_and_bad_fields(spark, tmp_path):
    # Made-up export rows: quoted commas, doubled quotes, a line break, blanks, a bad number.
    text = (
        '"h1","h2","h3","h4","h5","h6","h7","h8","h9","h10"\n'
        '"1",,"99/00","5","6","A, ""B""","Line\nbreak",,"12.5","Name "\n'
        '"x","2020-02-30","",,,"","",,,\n'
    )
    path = tmp_path / "transfers.csv"
    path.write_text(text, encoding="utf-8")
    zero = rows(load_csv_typed(spark, str(path), "transfers"))
    null = rows(load_csv_typed(spark, str(path), "transfers", blanks="null"))
    from decimal import Decimal

    assert zero[0] == (1, None, "99/00", 5, 6, 'A, "B"', "Line\nbreak", Decimal("0.000"), Decimal("12.500"), "Name ")
    assert null[0] == (1, None, "99/00", 5, 6, 'A, "B"', "Line\nbreak", None, Decimal("12.500"), "Name ")
    assert zero[1] == (None, None, "", 0, 0, "", "", Decimal("0.000"), Decimal("0.000"), "")
    assert null[1] == (None, None, "", None, None, "", "", None, None, None)


def test_csv_inferred_reads_header_names(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('"a","b"\n"1","x"\n,"y"\n', encoding="utf-8")
    df = load_csv_inferred(spark, str(path))
    assert df.columns == ["a", "b"] and dict(df.dtypes)["a"] == "int"
    assert rows(df) == [(1, "x"), (None, "y")]


def test_import_name_cache(spark, tmp_path):
    good = tmp_path / "cache.json"
    # Made-up cache content: an escaped and a literal non-ASCII name, a trailing space.
    good.write_text('{"7": "Caf\\u00e9 ", "12": "Ürdingen", "3": "A & B"}', encoding="utf-8")
    assert sorted(rows(import_name_cache(spark, str(good)))) == [(3, "A & B"), (7, "Café "), (12, "Ürdingen")]
    empty = tmp_path / "empty.json"
    empty.write_text("", encoding="utf-8")
    bad = tmp_path / "bad.json"
    bad.write_text("[1, 2, 3]", encoding="utf-8")
    for p in (empty, bad, tmp_path / "missing.json"):
        assert rows(import_name_cache(spark, str(p))) == []


def test_snapshot_bronze_twice(spark, sf0001, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    first = {r.table_name: r for r in refresh.snapshot_bronze(spark, sf0001, lake).collect()}
    again = Lake(spark, str(tmp_path / "lake"))
    second = {r.table_name: r for r in refresh.snapshot_bronze(spark, sf0001, again).collect()}
    assert set(first) == set(BRONZE_TABLES) and first == second
    for t in BRONZE_TABLES:
        src = read_source(spark, sf0001, t)
        assert first[t].row_count == src.count() and first[t].columns == ",".join(src.columns)
        assert_rows_equal(rows(again.read("bronze", t)), rows(src))


def copy_tables(src: str, dest) -> str:
    dest.mkdir()
    for f in BRONZE_TABLES + ("name_cache", "club_pages"):
        shutil.copyfile(f"{src}/{f}.parquet", dest / f"{f}.parquet")
    return str(dest)


def test_refresh_lakehouse_writes_every_layer(spark, sf0001, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    report = {(r.layer, r.table_name): r.row_count for r in refresh.refresh_lakehouse(spark, sf0001, lake).collect()}
    expected = (
        [("bronze", t) for t in BRONZE_TABLES]
        + [("silver", t) for t in SILVER_TABLES]
        + [("gold", t) for t in GOLD_TABLES]
        + [("model", t) for t in MODELS]
    )
    assert sorted(report) == sorted(expected)
    lay = Layers(spark, sf0001)
    for layer, t in expected[8:]:
        assert_rows_equal(rows(lake.read(layer, t)), rows(getattr(lay, t)()))
        assert report[(layer, t)] == getattr(lay, t)().count()
    # a second run ends with the same tables and rows
    again = refresh.refresh_lakehouse(spark, sf0001, Lake(spark, str(tmp_path / "lake")))
    assert {(r.layer, r.table_name): r.row_count for r in again.collect()} == report


def test_refresh_stops_on_repeated_key(spark, sf0001, tmp_path):
    src = copy_tables(sf0001, tmp_path / "src")
    players = pq.read_table(f"{src}/players.parquet")
    import pyarrow as pa

    pq.write_table(pa.concat_tables([players, players.slice(0, 1)]), f"{src}/players.parquet")
    lake = Lake(spark, str(tmp_path / "lake"))
    with pytest.raises(refresh.KeyViolation):
        refresh.refresh_lakehouse(spark, src, lake)
    assert not (tmp_path / "lake" / "bronze").exists()


def test_publish_warehouse_keeps_definitions(spark, sf0001, tmp_path):
    lay = Layers(spark, sf0001)
    gold = {t: getattr(lay, t)() for t in GOLD_TABLES}
    root = str(tmp_path / "wh")
    db = "wh_test"
    first = {r.table_name: r.row_count for r in warehouse.publish_warehouse(spark, gold, root, db).collect()}
    assert first == {t: gold[g].count() for t, g in warehouse.WAREHOUSE_TARGETS}
    # An existing table with fewer columns keeps them; rows are replaced.
    spark.sql(f"DROP TABLE {db}.clubs")
    narrow = gold["gold_clubs"].select("club_id", "club_name").limit(1)
    warehouse.publish_table(spark, narrow, root, db, "clubs")
    second = {r.table_name: r.row_count for r in warehouse.publish_warehouse(spark, gold, root, db).collect()}
    assert second == first
    assert spark.table(f"{db}.clubs").columns == ["club_id", "club_name"]
    assert_rows_equal(rows(spark.table(f"{db}.clubs")), rows(gold["gold_clubs"].select("club_id", "club_name")))
    # A table needing a column the new rows lack fails before any row changes.
    before = rows(spark.table(f"{db}.clubs"))
    with pytest.raises(warehouse.ColumnMismatch):
        warehouse.publish_table(spark, gold["gold_clubs"].drop("club_name"), root, db, "clubs")
    assert_rows_equal(rows(spark.table(f"{db}.clubs")), before)


def test_register_mart_views(spark, sf0001):
    lay = Layers(spark, sf0001)
    models = {m: getattr(lay, m)() for m in MODELS}
    counts = {r.view_name: r.row_count for r in warehouse.register_mart_views(spark, models).collect()}
    for m in MODELS:
        assert counts[m] == models[m].count()
        assert_rows_equal(rows(spark.sql(f"SELECT * FROM {m}")), rows(models[m]))


def test_season_partitions(spark, sf001, tmp_path):
    gg = Layers(spark, sf001).gold_games()
    folder = str(tmp_path / "by_season")
    out = warehouse.season_partitions(spark, gg, folder, season=2024)
    assert out.schema == gg.schema
    keep = gg.filter((F.col("season") != 2024) | F.col("home_club_goals").isNotNull())
    assert_rows_equal(rows(out), rows(keep))
    one = read_partitions(spark, folder, gg.schema, "season", 2023)
    assert_rows_equal(rows(one), rows(gg.filter("season = 2023")))
