"""Column expressions. All are built-in Spark expressions, so they stay in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hometown(city, country) -> Column:
    """`city, country`; NULL when either part is NULL. Blank parts are kept (`", X"`)."""
    return F.concat(_col(city), F.lit(", "), _col(country))


def is_blank(name) -> Column:
    """True when a name is NULL or exactly the empty string (no trimming)."""
    c = _col(name)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(name) -> Column:
    """The empty string becomes NULL; any other text, spaces included, stays."""
    return F.nullif(_col(name), F.lit(""))


def result_flags(goals_for, goals_against) -> tuple[Column, Column, Column]:
    """0/1 win, draw and loss flags of one side; all 0 when either score is NULL."""
    gf, ga = _col(goals_for), _col(goals_against)
    win = F.when(gf > ga, 1).otherwise(0)
    draw = F.when(gf == ga, 1).otherwise(0)
    loss = F.when(gf < ga, 1).otherwise(0)
    return win, draw, loss


def stage(round_, format_) -> Column:
    """A group round keeps its own name; other rounds are `League` in leagues, else `Knockout`."""
    r, f = _col(round_), _col(format_)
    return (
        F.when(r.startswith("Group"), r)
        .when(f == F.lit("league"), F.lit("League"))
        .otherwise(F.lit("Knockout"))
    )


def matchday_number(round_, format_) -> Column:
    """The number before the first `. ` of a league round `N. Matchday`; NULL otherwise."""
    r, f = _col(round_), _col(format_)
    return F.when(
        (f == F.lit("league")) & r.endswith(". Matchday"),
        F.substring_index(r, ". ", 1).try_cast("bigint"),
    )


def win_percentage(wins, games, scale: int | None = None) -> Column:
    """100 * wins / games.

    With `scale`, the quotient is computed and rounded half-up in exact decimal
    arithmetic before it becomes a double (23 wins in 160 games give 14.38, where
    double arithmetic would give 14.37). Without it, the percentage is unrounded.
    """
    w, g = _col(wins), _col(games)
    if scale is None:
        return F.try_divide(w.cast("double") * F.lit(100.0), g.cast("double"))
    exact = F.try_divide(w.cast("decimal(20,0)") * F.lit(100), g.cast("decimal(20,0)"))
    return F.round(exact, scale).cast("double")


def value_change(value, previous) -> Column:
    """Difference to the previous value; NULL when either is NULL."""
    return _col(value) - _col(previous)


def value_change_percentage(value, previous) -> Column:
    """The change as a percentage of the previous value; NULL when that is NULL or 0."""
    v, p = _col(value), _col(previous)
    return F.when(p != F.lit(0), (v - p).cast("double") * F.lit(100.0) / p.cast("double"))


def formation_family(formation) -> Column:
    """Groups formation variants: 4-3-x, 4-2-3-x, back threes; others stay as they are."""
    f = _col(formation)
    return (
        F.when(f.startswith("4-3"), F.lit("4-3-3 Variations"))
        .when(f.startswith("4-2-3"), F.lit("4-2-3-1 Variations"))
        .when(f.startswith("3-4") | f.startswith("3-5"), F.lit("3 at the back"))
        .otherwise(f)
    )


def money_label(value, missing: str) -> Column:
    """`€1,500,000` style label of an amount rounded to a whole number; `missing` if NULL."""
    v = _col(value)
    return F.when(v.isNull(), F.lit(missing)).otherwise(
        F.concat(F.lit("€"), F.format_number(v.cast("double"), 0))
    )


def percent_label(value) -> Column:
    """One decimal, ties to even, followed by `%`; NULL stays NULL."""
    v = _col(value).cast("double")
    return F.when(v.isNotNull(), F.concat(F.format_string("%.1f", F.bround(v, 1)), F.lit("%")))
