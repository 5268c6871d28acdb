"""Club-name repair: which clubs lack a name, where their names come from, and the cache.

Names are resolved from the name cache first and from fetched club profile pages
second. The page parser is a pair of regular expressions evaluated by Spark itself,
so pages never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import is_blank
from touchline.operators.lookups import bounded_lookup
from touchline.operators.refine import filter_competitions
from touchline.schemas import ALLOWED_COMPETITIONS

# The first <meta> tag whose property attribute is og:title, either attribute order,
# either quote style. Quoted values count as units, as they may hold a `>`.
ATTRIBUTES = r"""(?:[^>"']|"[^"]*+"|'[^']*+')"""
OG_TITLE_TAG = rf"""<meta\b{ATTRIBUTES}*?\sproperty\s*=\s*(["'])og:title\1{ATTRIBUTES}*+>"""
# The content attribute of that tag, quoted with ' or ".
CONTENT_ATTRIBUTE = r"""(?s)\scontent\s*=\s*(["'])(.*?)\1"""
# Title suffix of the club profile pages.
TITLE_SUFFIX = " - Facts and data"
# HTML entities decoded in names; &amp; goes last so that `&amp;lt;` stays `&lt;`.
ENTITIES = (
    ("&quot;", '"'),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&#39;", "'"),
    ("&#039;", "'"),
    ("&apos;", "'"),
    ("&amp;", "&"),
)


def extract_club_names(pages: DataFrame) -> DataFrame:
    """Club names from fetched profile pages (club_id, status, html).

    Only status-200 pages with HTML count. The name is the `content` of the first
    og:title meta tag, entity-decoded, with one trailing ` - Facts and data` removed.
    Nothing is trimmed. A page without such a tag gives no row.
    """
    tag = F.regexp_extract("html", OG_TITLE_TAG, 0)
    ok = pages.filter((F.col("status") == 200) & F.col("html").isNotNull()).select(
        "club_id", tag.alias("_tag")
    )
    with_content = ok.filter(F.col("_tag").rlike(CONTENT_ATTRIBUTE)).select(
        "club_id", F.regexp_extract("_tag", CONTENT_ATTRIBUTE, 2).alias("_raw")
    )
    name = F.col("_raw")
    for entity, char in ENTITIES:
        name = F.replace(name, F.lit(entity), F.lit(char))
    suffix = "\\Q" + TITLE_SUFFIX + "\\E\\z"
    return with_content.select("club_id", F.regexp_replace(name, suffix, "").alias("club_name"))


def missing_club_ids(games: DataFrame, ids=ALLOWED_COMPETITIONS) -> DataFrame:
    """Distinct club ids lacking a name (NULL or '') on the side they played, over
    allow-listed matches. One scan: each match yields its nameless sides."""
    g = filter_competitions(games, "competition_id", ids)
    sides = g.select(
        F.explode(
            F.array(
                F.when(is_blank("home_club_name"), F.col("home_club_id")),
                F.when(is_blank("away_club_name"), F.col("away_club_id")),
            )
        ).alias("club_id")
    )
    return sides.filter(F.col("club_id").isNotNull()).distinct()


def clubs_nameless_both_sides(games: DataFrame, ids=ALLOWED_COMPETITIONS) -> DataFrame:
    """Clubs lacking a name in at least one home row and in at least one away row."""
    g = filter_competitions(games, "competition_id", ids)
    sides = g.select(
        F.inline(
            F.array(
                F.struct(F.col("home_club_id").alias("club_id"), is_blank("home_club_name").alias("home"), F.lit(False).alias("away")),
                F.struct(F.col("away_club_id").alias("club_id"), F.lit(False).alias("home"), is_blank("away_club_name").alias("away")),
            )
        )
    ).filter(F.col("home") | F.col("away"))
    return (
        sides.groupBy("club_id")
        .agg(F.bool_or("home").alias("h"), F.bool_or("away").alias("a"))
        .filter(F.col("h") & F.col("a"))
        .select("club_id")
    )


def uncached_club_ids(
    games: DataFrame, cache: DataFrame, base_url: str, ids=ALLOWED_COMPETITIONS
) -> DataFrame:
    """Work list for a page fetcher: nameless clubs the cache does not hold, with URL."""
    wanted = missing_club_ids(games, ids)
    todo = wanted.join(cache.select("club_id"), "club_id", "left_anti")
    return todo.select("club_id", F.concat(F.lit(base_url), F.col("club_id").cast("string")).alias("url"))


def cached_club_names(cache: DataFrame, wanted: DataFrame) -> DataFrame:
    """Cache entries of the requested club ids only."""
    return cache.select("club_id", "club_name").join(wanted, "club_id", "left_semi")


def merge_name_cache(cache: DataFrame, extracted: DataFrame) -> DataFrame:
    """Upsert new names into the cache: every cached entry stays, and a new name is
    added only for a club id the cache lacks. Merging the same names again changes
    nothing."""
    old = cache.select("club_id", "club_name")
    new = extracted.select("club_id", "club_name").join(old.select("club_id"), "club_id", "left_anti")
    return old.unionByName(new)


def silver_club_names(
    games: DataFrame, cache: DataFrame, pages: DataFrame, ids=ALLOWED_COMPETITIONS, fetched: DataFrame | None = None
) -> DataFrame:
    """Names of the clubs lacking one in allow-listed matches: cached name first, then
    the name extracted from the club's fetched page. Unresolved clubs give no row.

    Given `fetched`, the stored rows of `new_names_for_cache`, the pages are not read again."""
    cached = cached_club_names(cache, missing_club_ids(games, ids))
    return cached.unionByName(new_names_for_cache(games, cache, pages, ids) if fetched is None else fetched)


def new_names_for_cache(games: DataFrame, cache: DataFrame, pages: DataFrame, ids=ALLOWED_COMPETITIONS) -> DataFrame:
    """Names resolved from pages in this run, to be merged into the next cache version."""
    wanted = missing_club_ids(games, ids)
    need_page = wanted.join(cache.select("club_id"), "club_id", "left_anti")
    return extract_club_names(pages.join(need_page, "club_id", "left_semi"))


def resolved_names(cache: DataFrame, pages: DataFrame) -> DataFrame:
    """Name lookup for any club id: its cached name, else the name on its fetched page.

    Only a match side without a name is ever looked up, and such a club is by
    definition one the repair wants, so repairing matches with this lookup gives the
    same rows as repairing them with `silver_club_names`, without a pass over the
    matches. It has at most one row per cache entry plus one per page.
    """
    fetched = extract_club_names(pages.join(cache.select("club_id"), "club_id", "left_anti"))
    return cache.select("club_id", "club_name").unionByName(fetched)


def resolved_names_lookup(cache: DataFrame, pages: DataFrame) -> DataFrame:
    """`resolved_names`, hinted for broadcast when small. The lookup holds at most one
    row per cache entry plus one per page, so that sum bounds its size."""
    return bounded_lookup(resolved_names(cache, pages), [cache, pages])


def name_repair_audit(silver_games_df: DataFrame, gold_games_df: DataFrame) -> DataFrame:
    """Per side: matches and distinct clubs lacking a name before and after the repair."""

    def counts(df: DataFrame, suffix: str) -> DataFrame:
        sides = df.select(
            F.inline(
                F.array(
                    F.struct(F.lit("home").alias("side"), F.col("home_club_id").alias("club_id"), is_blank("home_club_name").alias("blank")),
                    F.struct(F.lit("away").alias("side"), F.col("away_club_id").alias("club_id"), is_blank("away_club_name").alias("blank")),
                )
            )
        )
        return sides.groupBy("side").agg(
            F.count_if("blank").alias(f"games_{suffix}"),
            F.count_distinct(F.when(F.col("blank"), F.col("club_id"))).alias(f"clubs_{suffix}"),
        )

    sides = counts(silver_games_df, "before").join(counts(gold_games_df, "after"), "side", "full")
    return sides.select(
        "side",
        F.coalesce("games_before", F.lit(0)).alias("games_before"),
        F.coalesce("clubs_before", F.lit(0)).alias("clubs_before"),
        F.coalesce("games_after", F.lit(0)).alias("games_after"),
        F.coalesce("clubs_after", F.lit(0)).alias("clubs_after"),
    )
