"""Hand-worked cases: small inputs built here, with expected values worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from touchline.functions.expressions import formation_family, hometown, win_percentage
from touchline.operators import marts, names, refine

GOLD_GAMES_DDL = (
    "game_id bigint, competition_id string, season bigint, round string, date date, home_club_id bigint, "
    "away_club_id bigint, home_club_goals bigint, away_club_goals bigint, home_club_manager_name string, "
    "away_club_manager_name string, stadium string, attendance bigint, referee string, url string, "
    "home_club_formation string, away_club_formation string, home_club_name string, away_club_name string, "
    "name string"
)


def game(spark_rows, gid, rnd, home, away, hg, ag, att, hf, af, hm=None, am=None, season=2023, comp="CL", name="Cup"):
    spark_rows.append(
        (gid, comp, season, rnd, datetime.date(season, 9, 1), home, away, hg, ag, hm, am, "S", att, "R", "u",
         hf, af, f"Club {home}", f"Club {away}", name)
    )


def tournament(spark):
    rows = []
    game(rows, 1, "Group A", 1, 2, 2, 0, 100, "4-3-3", "4-4-2", hm="Ames")
    game(rows, 2, "Group A", 2, 3, 1, 1, 200, "4-4-2", "3-5-2")
    game(rows, 3, "Group A", 3, 1, 1, 0, None, "3-5-2", "4-3-3", am="Ames")
    game(rows, 4, "Final", 1, 3, 3, 1, 0, "4-3-3", "3-5-2", hm="Bell")
    return spark.createDataFrame(rows, GOLD_GAMES_DDL)


def test_tournament_standings(spark):
    lb = marts.leaderboard(tournament(spark))
    got = lb.select("format", "stage", "club_id", "games_played", "wins", "draws", "losses", "goals_for",
                    "goals_against", "goal_difference", "points", "position").collect()
    assert_rows_equal(
        [tuple(r) for r in got],
        [
            ("tournament", "Group A", 3, 2, 1, 1, 0, 2, 1, 1, 4, 1),
            ("tournament", "Group A", 1, 2, 1, 0, 1, 2, 1, 1, 3, 2),
            ("tournament", "Group A", 2, 2, 0, 1, 1, 1, 3, -2, 1, 3),
            ("tournament", "Knockout", 1, 1, 1, 0, 0, 3, 1, 2, 3, None),
            ("tournament", "Knockout", 3, 1, 0, 0, 1, 1, 3, -2, 0, None),
        ],
    )


def test_every_manager_gets_the_whole_season(spark):
    got = marts.club_win_analysis(tournament(spark), club_ids=[1]).select(
        "manager_name", "wins", "total_games", "win_rate"
    ).collect()
    assert_rows_equal([tuple(r) for r in got], [("Ames", 2, 3, 66.67), ("Bell", 2, 3, 66.67)])


def test_goal_formation_leaves_out_unknown_attendance(spark):
    got = marts.goal_formation(tournament(spark)).collect()
    assert len(got) == 1
    r = got[0]
    assert r.total_goals == 8 and r.avg_attendance == 100.0
    assert r.best_formation == "4-3-3" and abs(r.best_formation_win_rate - 200 / 3) < 1e-9


def league(spark, rounds, extra=()):
    rows = []
    for i in range(rounds):
        game(rows, i + 1, f"{i + 1}. Matchday", 1, 2, 1, 0, 10, "4-4-2", "4-4-2", comp="GB1", name="League")
    for j, r in enumerate(extra):
        game(rows, 1000 + j, r, 1, 2, 1, 0, 10, "4-4-2", "4-4-2", comp="GB1", name="League")
    return spark.createDataFrame(rows, GOLD_GAMES_DDL)


def test_competition_format_boundaries(spark):
    # '9. Matchday' is the largest round text; a lettered round beats every number.
    def fmt(df):
        return {r.format for r in marts.leaderboard(df).collect()}

    assert fmt(league(spark, 20)) == {"cup"}
    assert fmt(league(spark, 21)) == {"league"}
    assert fmt(league(spark, 21, ["Final"])) == {"cup"}


def test_formation_eligibility(spark):
    def best(matches, uses_of_a):
        rows = []
        for i in range(matches):
            hf = "3-4-3" if i < uses_of_a else "4-4-2"
            # formation A wins every match, the other formation never does
            game(rows, i, "1. Matchday", 1, 2, 1 if i < uses_of_a else 0, 0 if i < uses_of_a else 1, 5, hf, None)
        return marts.goal_formation(spark.createDataFrame(rows, GOLD_GAMES_DDL)).collect()[0].best_formation

    assert best(19, 9) == "3-4-3"
    assert best(20, 9) == "4-4-2"
    assert best(20, 10) == "3-4-3"


def test_win_rate_rounds_in_exact_decimals(spark):
    got = spark.range(1).select(win_percentage(F.lit(23), F.lit(160), scale=2).alias("r")).first().r
    assert got == 14.38


def test_null_score_is_a_game_without_result(spark):
    rows = []
    game(rows, 1, "Final", 5, 6, None, None, 10, None, None)
    lb = marts.leaderboard(spark.createDataFrame(rows, GOLD_GAMES_DDL)).filter("club_id = 5").first()
    assert (lb.games_played, lb.wins, lb.draws, lb.losses, lb.goals_for, lb.points) == (1, 0, 0, 0, 0, 0)


TRANSFER_DDL = (
    "player_id bigint, player_name string, transfer_season string, from_club_name string, to_club_name string, "
    "transfer_market_value_in_eur decimal(15,3), player_name_playerdf string"
)
PLAYER_DDL = (
    "player_id bigint, player_name string, current_club_name string, date_of_birth string, position string, "
    "hometown string, foot string, height_in_cm bigint, image_url string, market_value_in_eur bigint, "
    "highest_market_value_in_eur bigint"
)


def test_transfer_order_and_changes(spark):
    t = spark.createDataFrame(
        [
            (9, "P", "23/24", "B", "C", Decimal(150), "P"),
            (9, "P", "99/00", "C", "D", None, "P"),
            (9, "P", "19/20", "X", "A", Decimal(0), "P"),
            (9, "P", "21/22", "A", "B", Decimal(100), "P"),
        ],
        TRANSFER_DDL,
    )
    p = spark.createDataFrame([(9, "P", "D", "2000-01-01", "Attack", "a, b", "left", 180, "i", 5, 9)], PLAYER_DDL)
    mart = marts.mart_player_transfer_analysis(marts.players_model(t, p)).orderBy("transfer_order")
    got = [
        (r.transfer_season, r.transfer_order, r.previous_transfer_value, r.next_transfer_value, r.value_change,
         r.value_change_percentage, r.total_transfers, r.min_transfer_value, r.max_transfer_value,
         r.first_transfer_season, r.last_transfer_season)
        for r in mart.collect()
    ]
    assert got == [
        ("19/20", 1, None, Decimal(100), None, None, 4, Decimal(0), Decimal(150), "19/20", "99/00"),
        ("21/22", 2, Decimal(0), Decimal(150), Decimal(100), None, 4, Decimal(0), Decimal(150), "19/20", "99/00"),
        ("23/24", 3, Decimal(100), None, Decimal(50), 50.0, 4, Decimal(0), Decimal(150), "19/20", "99/00"),
        ("99/00", 4, Decimal(150), None, None, None, 4, Decimal(0), Decimal(150), "19/20", "99/00"),
    ]
    assert abs(mart.first().avg_transfer_value - 250 / 3) < 1e-9


def test_two_spellings_double_each_transfer(spark):
    t = spark.createDataFrame(
        [(9, "P. One", "20/21", "A", "B", Decimal(1), "x"), (9, "Player One", "21/22", "B", "C", Decimal(2), "x")],
        TRANSFER_DDL,
    )
    p = spark.createDataFrame([], PLAYER_DDL)
    assert marts.mart_player_transfer_analysis(marts.players_model(t, p)).count() == 4


APPEARANCE_DDL = (
    "appearance_id string, game_id bigint, player_id bigint, player_club_id bigint, player_current_club_id bigint, "
    "date date, player_name string, competition_id string, yellow_cards bigint, red_cards bigint, goals bigint, "
    "assists bigint, minutes_played bigint"
)
LINEUP_DDL = (
    "game_lineups_id string, date date, game_id bigint, player_id bigint, club_id bigint, player_name string, "
    "type string, position string, number bigint, team_captain boolean"
)


def test_lineup_join_repeats_and_drops(spark):
    d = datetime.date(2023, 1, 1)
    apps = spark.createDataFrame(
        [(f"{g}_1", g, 1, 7, 7, d, "P", "GB1", 0, 0, 0, 0, 90) for g in (1, 2, 3)] + [("4_1", 4, 1, 7, 7, d, "P", "NL1", 0, 0, 0, 0, 90)],
        APPEARANCE_DDL,
    )
    lineups = spark.createDataFrame(
        [
            ("a", d, 1, 1, 7, "P", "starting_lineup", "GK", 1, False),
            ("b", d, 1, 1, 7, "P", "starting_lineup", "GK", 1, False),
            ("c", d, 2, 1, 7, "P", "starting_lineup", "GK", 1, False),
            ("d", d, 2, 1, 7, "P", "starting_lineup", "CB", None, False),
            ("e", d, 4, 1, 7, "P", "starting_lineup", "GK", 1, False),
        ],
        LINEUP_DDL,
    )
    got = refine.silver_appearances(apps, lineups).groupBy("game_id").count().collect()
    assert sorted((r.game_id, r["count"]) for r in got) == [(1, 1), (2, 2)]
    detail = refine.appearance_lineup_detail(apps, lineups).groupBy("game_id").count().collect()
    assert sorted((r.game_id, r["count"]) for r in detail) == [(1, 2), (2, 2)]


def test_hometown_and_formation_family(spark):
    df = spark.createDataFrame(
        [(None, "X", "4-3-1-2"), ("", "", "4-2-3-1"), ("C", "D", "3-5-2 flat"), ("E", "F", "3-1-4-2"), ("G", "H", None)],
        "city string, country string, f string",
    )
    got = df.select(hometown("city", "country"), formation_family("f")).collect()
    assert [tuple(r) for r in got] == [
        (None, "4-3-3 Variations"),
        (", ", "4-2-3-1 Variations"),
        ("C, D", "3 at the back"),
        ("E, F", "3-1-4-2"),
        ("G, H", None),
    ]


# Page markup below is made up for the test.
PAGES = [
    (1, 200, '<html><head><meta property="og:title" content="A &amp; B - Facts and data"></head></html>'),
    (2, 200, "<meta content='Caf&#39;s &apos;X&#039; - Facts and data' property='og:title'/>"),
    (3, 200, '<meta name="x" content="no"><meta property="og:title" content="First - Facts and data">'
             '<meta property="og:title" content="Second - Facts and data">'),
    (4, 200, '<meta property="og:description" content="Not a title">'),
    (5, 404, '<meta property="og:title" content="Gone - Facts and data">'),
    (6, 200, None),
    (7, 200, '<meta property="og:title" content="&quot;Q&quot; &lt;&gt; &amp;lt; Club  - Facts and data - Facts and data">'),
    (8, 200, '<meta data-property="og:title" content="Wrong"><meta\n property = "og:title"\n content = "Ünïon  ">'),
]


def test_extract_club_names(spark):
    pages = spark.createDataFrame(PAGES, "club_id bigint, status int, html string")
    got = {r.club_id: r.club_name for r in names.extract_club_names(pages).collect()}
    assert got == {
        1: "A & B",
        2: "Caf's 'X'",
        3: "First",
        7: '"Q" <> &lt; Club  - Facts and data',
        8: "Ünïon  ",
    }


def test_merge_name_cache_is_idempotent(spark):
    cache = spark.createDataFrame([(1, "Old "), (2, "Two")], "club_id bigint, club_name string")
    new = spark.createDataFrame([(1, "New"), (3, "Three")], "club_id bigint, club_name string")
    once = names.merge_name_cache(cache, new)
    twice = names.merge_name_cache(once, new)
    expected = [(1, "Old "), (2, "Two"), (3, "Three")]
    assert_rows_equal([tuple(r) for r in once.collect()], expected)
    assert_rows_equal([tuple(r) for r in twice.collect()], expected)


def test_fill_club_names_keeps_existing_names(spark):
    games = spark.createDataFrame(
        [(1, 10, 11, "", None), (2, 10, 12, "Own ", ""), (3, 12, 13, None, "X")],
        "game_id bigint, home_club_id bigint, away_club_id bigint, home_club_name string, away_club_name string",
    )
    lookup = spark.createDataFrame([(10, "Ten"), (11, "Eleven")], "club_id bigint, club_name string")
    got = refine.fill_club_names(games, lookup).orderBy("game_id").collect()
    assert [(r.home_club_name, r.away_club_name) for r in got] == [("Ten", "Eleven"), ("Own ", None), (None, "X")]


def test_round_record_pairs_every_spelling_like_a_full_outer_join(spark):
    # Club 7 is spelled two ways at home and once (NULL) away in one round; club 8 plays
    # only away, club 9 only at home; a repeated match counts twice.
    rows = []
    game(rows, 1, "Last 16", 7, 8, 2, 1, 10, None, None)
    game(rows, 2, "Last 16", 7, 9, 0, 0, 10, None, None)
    game(rows, 3, "Last 16", 9, 7, None, None, 10, None, None)
    game(rows, 3, "Last 16", 9, 7, None, None, 10, None, None)
    df = spark.createDataFrame(rows, GOLD_GAMES_DDL)
    df = df.withColumn(
        "home_club_name", F.when(F.col("game_id") == 2, F.lit("Club 7 ")).otherwise(F.col("home_club_name"))
    ).withColumn("away_club_name", F.when(F.col("away_club_id") == 7, F.lit(None)).otherwise(F.col("away_club_name")))
    records = marts.side_round_records(df)
    got = marts.club_round_record(records)

    keys = ["season", "competition_name", "round", "club_id"]

    def side(name: str, p: str):
        r = records.filter(F.col("side") == name)
        return r.select(*keys, F.col("club_name").alias(f"{p}_name"), *[F.col(m).alias(f"{p}_{m}") for m in marts.RECORD_MEASURES])

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    joined = side("home", "h").join(side("away", "a"), keys, "full")
    brute = joined.select(
        *keys,
        F.coalesce("h_name", "a_name"),
        *[z(f"h_{m}") + z(f"a_{m}") for m in marts.RECORD_MEASURES],
    )
    assert_rows_equal([tuple(r) for r in got.collect()], [tuple(r) for r in brute.collect()])
    club7 = sorted((r.club_name or "", r.games_played) for r in got.filter(F.col("club_id") == 7).collect())
    assert club7 == [("Club 7", 3), ("Club 7 ", 3)]


def test_exploration_columns_drop_only_the_listed_columns(spark):
    players = spark.createDataFrame(
        [(1, "A", "B", "A B", "Town", "2025-06-30 00:00:00", "Attack")],
        "player_id bigint, first_name string, last_name string, name string, city_of_birth string, "
        "contract_expiration_date string, position string",
    )
    assert refine.exploration_columns(players, "players").columns == ["player_id", "name", "position"]
    transfers = spark.createDataFrame(
        [(1, datetime.date(2020, 7, 1), "20/21", Decimal("1.000"))],
        "player_id bigint, transfer_date date, transfer_season string, transfer_fee decimal(15,3)",
    )
    assert refine.exploration_columns(transfers, "transfers").columns == ["player_id", "transfer_season"]
    assert refine.exploration_columns(players, "clubs").columns == players.columns
