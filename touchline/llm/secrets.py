"""Secrets in texts: fixed patterns, and tokens that look random by a battery of tests.

Every run of 20 or more key characters is a candidate. Its alphabet is inferred (decimal, hex,
base32, base64). Three tests then ask whether it can be uniform over that alphabet: chi-squared
of its character counts, runs of character kinds, and the serial correlation of neighbours. What
passes is held against ordinary text, in which the kind of character seldom changes. The chance
that text changes as often is bounded in closed form, and the Benjamini-Hochberg rule limits the
share of false findings among all candidates of a length class.

All expressions are Spark SQL functions. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Kinds in the order of a report: pattern, the group whose length counts, its least length.
#: Every text is searched for all of them. Character classes list single characters, which Java looks
#: up in one table, while it tries ranges one by one; the lookahead rules out most places by their first letter.
PATTERNS = {
    "assign": (r"""(?=[AaPpSsTt])((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0123456789abcdef]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]
CANDIDATE = f"[{ALPHABET}+/_=-]{{20,}}"
#: Share of pairs of neighbours in text that change between small letters, capitals and digits, at most.
TEXT_CHANGES = 0.1
#: Share of false findings that is allowed among the random-looking tokens.
FALSE_SHARE = 0.01
#: Standard deviations from uniform beyond which a token does not count as random.
UNIFORM_LIMIT = 3.5
#: Upper ends of the length classes, and the size of a step of -ln(p) in their counts.
LENGTHS = (24, 32, 48, 64, 128)
STEP, STEPS = 0.5, 200


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)`, with the value computed once. Spark copies an expression to every place that
    uses it, and inside a function over an array it computes each copy again for every element."""
    return F.transform(F.array(value), then)[0]


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Every match as (start, end, part), part being the given group; an empty array without any."""
    p = F.lit(pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, p, F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, p, F.lit(group)).alias("part"),
    )
    kind = "array<struct<start:int,end:int,part:string>>"

    def step(acc: Column, m: Column) -> Column:
        start = acc["at"] + m["gap"]
        span = F.struct(start.alias("start"), (start + m["size"]).alias("end"), m["part"].alias("part"))
        return F.when(m["size"].isNull(), acc).otherwise(F.struct((start + m["size"]).alias("at"), F.concat(acc["out"], F.array(span)).alias("out")))

    none = F.array().cast(kind)
    # Most texts have no match; they are read once and build nothing.
    return F.when(text.rlike(pattern), F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda acc: acc["out"])).otherwise(none)


def as_spans(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def base_spans(text: Column) -> Column:
    """The spans of the fixed patterns as (start, kind number, end), in that order."""

    def long_enough(found: Column, least: int) -> Column:
        return F.filter(found, lambda m: F.length(m["part"]) >= least)

    return F.array_sort(F.concat(*(
        as_spans(long_enough(matches(text, pattern, group), least), kind) for kind, (pattern, group, least) in enumerate(PATTERNS.values())
    )))


def alphabet(plain: Column) -> Column:
    """The size of the alphabet of a token, and how often neighbours drawn from it differ in kind."""

    def known(size: int, small: float, capital: float) -> Column:
        changing = 1 - small * small - capital * capital - (1 - small - capital) * (1 - small - capital)
        return F.struct(F.lit(float(size)).alias("size"), F.lit(float(changing)).alias("changing"))

    return (
        F.when(plain.rlike("^[0-9]*$"), known(10, 0, 0))
        .when(plain.rlike("^[0-9a-f]*$"), known(16, 6 / 16, 0))
        .when(plain.rlike("^[0-9A-F]*$"), known(16, 0, 6 / 16))
        .when(plain.rlike("^[A-Z2-7]*$"), known(32, 0, 26 / 32))
        .otherwise(known(62, 26 / 62, 26 / 62))
    )


def serial_correlation(letters: Column, n: Column) -> Column:
    """How far the places of neighbours in ALPHABET go together, in standard deviations."""

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, v: s + v)

    def of(off: Column) -> Column:
        spread = total(F.transform(off, lambda v: v * v))
        pairs = F.zip_with(F.slice(off, 1, F.size(off) - 1), F.slice(off, 2, F.size(off) - 1), lambda a, b: a * b)
        return F.abs(total(pairs)) / F.greatest(spread, F.lit(1e-9)) * F.sqrt(n)

    values = F.transform(letters, lambda c: F.instr(F.lit(ALPHABET), c).cast("double"))
    return once(once(total(values) / n, lambda mean: F.transform(values, lambda v: v - mean)), of)


def surprise(token: Column) -> Column:
    """How unlikely ordinary text is to look like this token: -ln of a bound on the chance.

    0 if a test refutes that the token is uniform over its alphabet.
    """

    def tested(plain: Column, letters: Column, known: Column, changes: Column) -> Column:
        n, size, changing = F.length(plain).cast("double"), known["size"], known["changing"]
        squares = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(letters, lambda d: d == c)), F.lit(2.0)))
        chi_z = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (1 - 1 / n))
        runs_z = F.abs(changes - (n - 1) * changing) / F.sqrt(F.greatest((n - 1) * changing * (1 - changing), F.lit(0.25)))
        share = F.least(F.greatest(changes / (n - 1), F.lit(TEXT_CHANGES)), F.lit(1 - 1e-9))
        bound = (n - 1) * (share * F.log(share / TEXT_CHANGES) + (1 - share) * F.log((1 - share) / (1 - TEXT_CHANGES)))
        return F.when(F.greatest(chi_z, runs_z, serial_correlation(letters, n)) <= UNIFORM_LIMIT, bound).otherwise(F.lit(0.0))

    def long_enough(plain: Column) -> Column:
        letters = F.filter(F.split(plain, ""), lambda c: c != "")
        kinds = F.translate(plain, ALPHABET, "0" * 10 + "a" * 26 + "A" * 26)
        changes = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1
        found = once(
            F.struct(letters.alias("letters"), alphabet(plain).alias("known"), changes.alias("changes")),
            lambda x: tested(plain, x["letters"], x["known"], x["changes"]),
        )
        return F.when(F.length(plain) >= 16, found).otherwise(F.lit(0.0))

    return once(F.regexp_replace(token, "[^A-Za-z0-9]", ""), long_enough)


def length_class(size: Column) -> Column:
    return sum(((size > end).cast("int") for end in LENGTHS), F.lit(0))


def candidates(text: Column) -> Column:
    """Runs of key characters as (start, end, class, surprise)."""
    return F.transform(
        matches(text, CANDIDATE),
        lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), length_class(m["end"] - m["start"]).alias("class"), surprise(m["part"]).alias("surprise")),
    )


def least_surprise(df: DataFrame, text_col: str) -> dict[int, float]:
    """For each length class, the surprise from which at most FALSE_SHARE of the findings are ordinary text.

    Counts every candidate of the table; at most 6 x 201 counts come to the driver.
    """
    step = F.least(F.floor(F.col("c.surprise") / STEP), F.lit(STEPS))
    counted = df.select(F.explode(candidates(F.col(text_col))).alias("c")).groupBy(F.col("c.class").alias("class"), step.alias("step")).count().collect()
    found = {}
    for k in {r["class"] for r in counted}:
        own = {r["step"]: r["count"] for r in counted if r["class"] == k}
        total, above = sum(own.values()), 0
        for at in range(STEPS, 0, -1):
            above += own.get(at, 0)
            if above and math.exp(-at * STEP) <= FALSE_SHARE * above / total:
                found[k] = at * STEP
    return found


def find_secrets(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans`` to every row: (start, kind number, end) of each secret, by start, then kind.

    Kind numbers index KINDS. Spans of the fixed patterns may overlap; a random-looking token is
    added only where none of them lies. Null and empty texts have no spans. An existing column
    ``spans`` is replaced; the others stay.
    """
    cutoffs = least_surprise(df, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.withColumn("spans", base_spans(text))
    least = {k: cutoffs.get(k, 1e9) for k in range(len(LENGTHS) + 1)}
    enough = F.create_map(*(F.lit(x) for pair in least.items() for x in pair))
    random = F.filter(
        candidates(text),
        lambda c: (c["surprise"] >= enough[c["class"]]) & ~F.exists("spans", lambda s: (s["start"] < c["end"]) & (s["end"] > c["start"])),
    )
    return rows.withColumn("spans", F.array_sort(F.concat("spans", as_spans(random, KINDS.index(RANDOM)))))


def of_kind(spans: Column, kind: int) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or chain of overlapping spans, replaced by a mark."""

    def step(acc: Column, s: Column) -> Column:
        new = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] < acc["at"], acc["out"]).otherwise(new).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
