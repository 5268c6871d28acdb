"""Match-play statistics: home advantage, club-pair records, goal timing and cards.

Each statistic is one aggregate over the match or event table with a map-side partial
step. Events are first reduced to one row per match and bucket, so the join that adds a
match's competition and season carries counts, not raw events, and a club or match in a
large share of all rows never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Goal-timing buckets: fifteen-minute bands of regular time, then stoppage time.
BAND_MINUTES = 15
REGULAR_TIME = 90

# Card kinds as the event descriptions spell them, checked in this order.
CARD_KINDS = (
    ("Second yellow", "second_yellow"),
    ("Red card", "red"),
    ("Yellow card", "yellow"),
)


def scored_match_rows(games: DataFrame) -> DataFrame:
    """One row per distinct (game_id, competition, season, date, clubs, scores) with
    both scores known; repeated match rows count once."""
    cols = (
        "game_id", "competition_id", "season", "date", "home_club_id", "away_club_id",
        "home_club_goals", "away_club_goals",
    )
    return (
        games.select(*cols)
        .filter(F.col("home_club_goals").isNotNull() & F.col("away_club_goals").isNotNull())
        .distinct()
    )


def _share(part: str, whole: str) -> Column:
    return F.col(part).cast("double") / F.col(whole).cast("double")


def home_advantage(games: DataFrame) -> DataFrame:
    """Per competition and season: scored matches, home wins, draws and away wins with
    their shares, and mean goals of the home and the away side per match."""
    m = scored_match_rows(games)
    hg, ag = F.col("home_club_goals"), F.col("away_club_goals")
    totals = m.groupBy("competition_id", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(hg > ag).alias("home_wins"),
        F.count_if(hg == ag).alias("draws"),
        F.count_if(hg < ag).alias("away_wins"),
        F.sum(hg).alias("home_goals"),
        F.sum(ag).alias("away_goals"),
    )
    return totals.select(
        "competition_id",
        "season",
        "matches",
        "home_wins",
        "draws",
        "away_wins",
        _share("home_wins", "matches").alias("home_win_share"),
        _share("draws", "matches").alias("draw_share"),
        _share("away_wins", "matches").alias("away_win_share"),
        (F.col("home_goals").cast("double") / F.col("matches")).alias("home_goals_per_match"),
        (F.col("away_goals").cast("double") / F.col("matches")).alias("away_goals_per_match"),
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """The all-time record of every pair of clubs that met, over scored matches.

    One row per unordered pair, `club_a` being the smaller id: matches, wins of each,
    draws, goals of each, and the first and last meeting dates. Only pairs that played
    each other appear; nothing pairs clubs that never met.
    """
    m = scored_match_rows(games)
    home_is_a = F.col("home_club_id") < F.col("away_club_id")
    a_goals = F.when(home_is_a, F.col("home_club_goals")).otherwise(F.col("away_club_goals"))
    b_goals = F.when(home_is_a, F.col("away_club_goals")).otherwise(F.col("home_club_goals"))
    pairs = m.select(
        F.least("home_club_id", "away_club_id").alias("club_a"),
        F.greatest("home_club_id", "away_club_id").alias("club_b"),
        "date",
        a_goals.alias("a_goals"),
        b_goals.alias("b_goals"),
    )
    return pairs.groupBy("club_a", "club_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("a_goals") > F.col("b_goals")).alias("club_a_wins"),
        F.count_if(F.col("a_goals") == F.col("b_goals")).alias("draws"),
        F.count_if(F.col("a_goals") < F.col("b_goals")).alias("club_b_wins"),
        F.sum("a_goals").alias("club_a_goals"),
        F.sum("b_goals").alias("club_b_goals"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def match_competition_season(games: DataFrame) -> DataFrame:
    """(game_id, competition_id, season) of each match; repeated match rows count once.

    The rows are shuffled on game_id and de-duplicated inside that partitioning, so a
    join on game_id needs no second shuffle of them.
    """
    return games.select("game_id", "competition_id", "season").repartition("game_id").distinct()


def minute_band(minute) -> Column:
    """`1-15` ... `76-90` for regular time, `90+` for stoppage time, `unknown` when the
    minute is missing or not positive (shoot-out kicks carry -1)."""
    m = F.col(minute) if isinstance(minute, str) else minute
    lo = F.floor((m - 1) / BAND_MINUTES) * BAND_MINUTES + 1
    return (
        F.when(m.isNull() | (m < 1), F.lit("unknown"))
        .when(m > REGULAR_TIME, F.lit(f"{REGULAR_TIME}+"))
        .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + BAND_MINUTES - 1).cast("string")))
    )


def _per_competition_season(per_match: DataFrame, games: DataFrame, bucket: list[str], measure: str) -> DataFrame:
    """Adds each match's competition and season to per-match counts, sums them per
    competition, season and bucket, and adds each bucket's share of its competition season.

    Callers shuffle the events on game_id before counting them per match: a match has
    only a few events per bucket, so a map-side partial count would hardly shrink them,
    and the counts then meet the matches in the join without another shuffle.
    """
    summed = (
        per_match.join(match_competition_season(games), "game_id", "inner")
        .groupBy("competition_id", "season", *bucket)
        .agg(F.sum("n").alias(measure))
    )
    whole = Window.partitionBy("competition_id", "season")
    return summed.withColumn("share", F.col(measure).cast("double") / F.sum(measure).over(whole).cast("double"))


def goal_minute_bands(game_events: DataFrame, games: DataFrame) -> DataFrame:
    """Goals per competition, season and minute band, with each band's share of the
    competition season's goals. Shoot-out kicks are not goals here."""
    goals = game_events.filter(F.col("type") == F.lit("Goals")).repartition("game_id")
    per_match = goals.groupBy("game_id", minute_band("minute").alias("minute_band")).agg(F.count(F.lit(1)).alias("n"))
    return _per_competition_season(per_match, games, ["minute_band"], "goals").select(
        "competition_id", "season", "minute_band", "goals", "share"
    )


def card_kind(description) -> Column:
    """`yellow`, `second_yellow` or `red` from a card event's description; `unknown`
    when it names none of them."""
    d = F.col(description) if isinstance(description, str) else description
    out = F.lit("unknown")
    for text, kind in reversed(CARD_KINDS):
        out = F.when(d.contains(text), F.lit(kind)).otherwise(out)
    return out


def card_reason(description) -> Column:
    """The stated reason of a card: the description's third comma-separated part,
    trimmed; NULL when there is none or it is empty."""
    d = F.col(description) if isinstance(description, str) else description
    return F.nullif(F.trim(F.get(F.split(d, ","), 2)), F.lit(""))


def card_reasons(game_events: DataFrame, games: DataFrame) -> DataFrame:
    """Cards per competition, season, kind and stated reason, with each row's share of
    the competition season's cards."""
    cards = game_events.filter(F.col("type") == F.lit("Cards")).repartition("game_id")
    per_match = cards.groupBy(
        "game_id", card_kind("description").alias("card"), card_reason("description").alias("reason")
    ).agg(F.count(F.lit(1)).alias("n"))
    return _per_competition_season(per_match, games, ["card", "reason"], "cards").select(
        "competition_id", "season", "card", "reason", "cards", "share"
    )


# Matches in a club's form line.
FORM_LENGTH = 5


def club_form(games: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Each club's form before every scored match: its previous `length` scored matches
    (by date, then game id, side and result), their points (3 for a win, 1 for a draw)
    and their results as a line of W, D and L, oldest first.

    No window holds all matches of a club, since a club may play in a large share of
    all matches. The matches are grouped per club and month. Each month gives its last
    `length` matches, and a window over a club's months (one row per month) carries
    those of the previous `length` months forward; at least `length` earlier matches
    lie in them when the club played that often. Earlier matches of the same month come
    from a window over that club's month.
    """

    def side(own: str, other: str) -> Column:
        gf, ga = F.col(f"{own}_club_goals"), F.col(f"{other}_club_goals")
        return F.struct(
            F.lit(own).alias("side"),
            F.col(f"{own}_club_id").alias("club_id"),
            F.when(gf > ga, F.lit("W")).when(gf == ga, F.lit("D")).otherwise(F.lit("L")).alias("result"),
        )

    m = scored_match_rows(games)
    sides = m.select("game_id", "date", F.inline(F.array(side("home", "away"), side("away", "home"))))
    sides = sides.withColumn("month", F.trunc("date", "month")).withColumn(
        "entry", F.struct("date", "game_id", "side", "result")
    )

    in_month = Window.partitionBy("club_id", "month").orderBy("date", "game_id", "side", "result")
    sides = sides.withColumn("_earlier", F.collect_list("entry").over(in_month.rowsBetween(-length, -1)))

    newest_first = Window.partitionBy("club_id", "month").orderBy(
        F.desc("date"), F.desc("game_id"), F.desc("side"), F.desc("result")
    )
    month_tail = (
        sides.withColumn("_n", F.row_number().over(newest_first))
        .filter(F.col("_n") <= length)
        .groupBy("club_id", "month")
        .agg(F.collect_list("entry").alias("_tail"))
    )
    before = Window.partitionBy("club_id").orderBy("month").rowsBetween(-length, -1)
    carried = month_tail.select(
        "club_id", "month", F.flatten(F.collect_list("_tail").over(before)).alias("_carried")
    )

    joined = sides.join(carried, ["club_id", "month"], "inner")
    history = F.array_sort(F.concat(F.coalesce("_carried", F.array()), "_earlier"))
    last = F.slice(history, F.greatest(F.size(history) - length + 1, F.lit(1)), length)
    results = F.transform(last, lambda e: e["result"])
    points = F.aggregate(
        results,
        F.lit(0).cast("bigint"),
        lambda acc, r: acc + F.when(r == "W", 3).when(r == "D", 1).otherwise(0),
    )
    return joined.select(
        "game_id",
        "date",
        "club_id",
        "side",
        F.size(last).cast("bigint").alias("form_matches"),
        points.alias("form_points"),
        F.array_join(results, "").alias("form"),
    )


def transfer_flows(transfers: DataFrame, clubs: DataFrame) -> DataFrame:
    """Moves between domestic leagues: per (from league, to league), over distinct
    transfer rows, the number of moves, paid, free and unknown-fee moves, the summed
    fees and the mean market value at the move. A club id that is not a club (such
    as Without Club or Retired) or a club without a league gives a NULL league.

    Each move looks up the league of both clubs in the club table, which holds one
    row per club; the lookup is an equi-join that Spark broadcasts when the table is
    small and shuffles otherwise.
    """
    leagues = clubs.select("club_id", F.col("domestic_competition_id").alias("competition_id"))
    moves = transfers.select(
        "player_id", "transfer_date", "transfer_season", "from_club_id", "to_club_id",
        "transfer_fee", "market_value_in_eur", "from_club_name", "to_club_name", "player_name",
    ).distinct()
    fee = F.col("transfer_fee")
    def league_of(side: str) -> DataFrame:
        return leagues.select(
            F.col("club_id").alias(f"{side}_club_id"), F.col("competition_id").alias(f"{side}_competition_id")
        )

    with_leagues = moves.join(league_of("from"), "from_club_id", "left").join(league_of("to"), "to_club_id", "left")
    return with_leagues.groupBy("from_competition_id", "to_competition_id").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_if(fee > 0).alias("paid_moves"),
        F.count_if(fee == 0).alias("free_moves"),
        F.count_if(fee.isNull()).alias("unknown_fee_moves"),
        F.sum(fee).alias("total_fees"),
        F.avg(F.col("market_value_in_eur").cast("double")).alias("mean_market_value"),
    )


def club_captains(lineups: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Who captained each club in each season: per club, season and player, the
    matches the player was named captain in the line-up, and that count's share of the
    club's matches with a named captain that season. An entry made twice counts once.

    One pass over the line-ups: the captains of each match and club are gathered into
    a short sorted list, so the club's matches are counted from each list's first entry
    and the line-ups are read once.
    """
    per_match = (
        lineups.filter(F.col("team_captain"))
        .groupBy("game_id", "club_id")
        .agg(F.array_sort(F.collect_set("player_id")).alias("_captains"))
    )
    seasons = games.select("game_id", "season").distinct()
    named = per_match.join(seasons, "game_id", "inner").select(
        "club_id", "season", F.posexplode("_captains").alias("_pos", "player_id")
    )
    per_player = named.groupBy("club_id", "season", "player_id").agg(
        F.count(F.lit(1)).alias("captained"), F.count_if(F.col("_pos") == 0).alias("_first")
    )
    club_season = Window.partitionBy("club_id", "season")
    names = players.select("player_id", F.col("name").alias("player_name"))
    return (
        per_player.withColumn("club_matches", F.sum("_first").over(club_season).cast("bigint"))
        .join(names, "player_id", "left")
        .select(
            "club_id",
            "season",
            "player_id",
            "player_name",
            "captained",
            "club_matches",
            (F.col("captained").cast("double") / F.col("club_matches").cast("double")).alias("share"),
        )
    )


# League rounds are named `<N>. Matchday`.
MATCHDAY_ROUND = r"^[0-9]+\. Matchday$"


def standings_by_matchday(games: DataFrame) -> DataFrame:
    """Each league's table after every matchday: per competition, season, matchday and
    club, the club's record over matchdays 1..N and its position (points, goal
    difference and goals for descending, then club id).

    Scored matches of `<N>. Matchday` rounds count, repeated rows once. A club appears
    after every matchday of its competition season from 1 to the season's last, also
    after matchdays it did not play. Its matchday results are gathered into one short
    list per club and season (one entry per matchday), and the running totals after
    each matchday are computed in place from it; positions are then ranked among the
    clubs of one competition, season and matchday.
    """

    def side(own: str, other: str) -> Column:
        gf, ga = F.col(f"{own}_club_goals"), F.col(f"{other}_club_goals")
        return F.struct(
            F.col(f"{own}_club_id").alias("club_id"),
            gf.alias("gf"),
            ga.alias("ga"),
        )

    m = (
        games.select(
            "game_id", "competition_id", "season", "round", "date", "home_club_id", "away_club_id",
            "home_club_goals", "away_club_goals",
        )
        .filter(
            F.col("home_club_goals").isNotNull()
            & F.col("away_club_goals").isNotNull()
            & F.col("round").rlike(MATCHDAY_ROUND)
        )
        .distinct()
    )
    sides = m.select(
        "competition_id",
        "season",
        F.substring_index("round", ".", 1).cast("bigint").alias("matchday"),
        F.inline(F.array(side("home", "away"), side("away", "home"))),
    )
    per_matchday = sides.groupBy("competition_id", "season", "club_id", "matchday").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("wins"),
        F.count_if(F.col("gf") == F.col("ga")).alias("draws"),
        F.count_if(F.col("gf") < F.col("ga")).alias("losses"),
        F.sum("gf").alias("gf"),
        F.sum("ga").alias("ga"),
    )
    measures = ("played", "wins", "draws", "losses", "gf", "ga")
    per_club = per_matchday.groupBy("competition_id", "season", "club_id").agg(
        F.collect_list(F.struct("matchday", *measures)).alias("_days")
    )
    last_day = F.max(F.aggregate("_days", F.lit(0).cast("bigint"), lambda acc, d: F.greatest(acc, d["matchday"])))
    per_club = per_club.withColumn(
        "_last", last_day.over(Window.partitionBy("competition_id", "season"))
    )

    def running(d, c: str) -> Column:
        upto = F.filter("_days", lambda r: r["matchday"] <= d)
        return F.aggregate(upto, F.lit(0).cast("bigint"), lambda acc, r: acc + r[c])

    tables = per_club.select(
        "competition_id",
        "season",
        "club_id",
        F.explode(
            F.transform(
                F.sequence(F.lit(1).cast("bigint"), F.col("_last")),
                lambda d: F.struct(d.alias("matchday"), *[running(d, c).alias(c) for c in measures]),
            )
        ).alias("_t"),
    ).select("competition_id", "season", "club_id", "_t.*")
    tables = tables.withColumn("goal_difference", F.col("gf") - F.col("ga")).withColumn(
        "points", F.col("wins") * 3 + F.col("draws")
    )
    order = Window.partitionBy("competition_id", "season", "matchday").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("gf"), F.asc("club_id")
    )
    return tables.select(
        "competition_id",
        "season",
        "matchday",
        "club_id",
        "played",
        "wins",
        "draws",
        "losses",
        F.col("gf").alias("goals_for"),
        F.col("ga").alias("goals_against"),
        "goal_difference",
        "points",
        F.row_number().over(order).cast("bigint").alias("position"),
    )
