"""Toxicity scores: boosted trees over dense features of a text, with isotonic calibration.

The lexicon is learned from the training texts. Features are how densely its words occur, plain
and in disguised spelling, how near they stand to a second-person word, and the rates of
capitals, punctuation and disguised words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.llm import boosting, near_duplicates
from touchline.llm.steps import stored

#: Labelled rows that a model is fitted on at most, drawn by a hash of the id.
FIT_ROWS = 20_000
#: A word is learned if chance alone would put it into so many toxic texts with at most this probability. Cross-validation picks one of these.
CHANCES = (1e-2, 1e-3, 1e-4, 1e-5, 1e-6)
#: Parts of the training texts in the cross-validation.
FOLDS = 5
#: Score from which a text counts as toxic.
TOXIC = 0.3
FEATURES = 10
#: Bytes on either side of a lexicon word in which a second-person word counts as near.
NEAR = 40

LETTER = rb"[a-z\x80-\xff]"
SECOND_PERSON = re.compile(rb"(?<!" + LETTER + rb")(?:you|your|yours|yourself|du|dich|dir|dein|deine|ihr|euch|sie|tu|te|toi|vous|votre|vos|usted|ustedes|vosotros|tus?)(?!" + LETTER + rb")")
#: Digits and signs that stand for letters in disguised spelling.
PLAIN = bytes.maketrans(b"013457@$", b"oieastas")
#: Everything but letters becomes a space, so that words stand between spaces at their old places.
SPACED = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
DISGUISED = re.compile(rb"[a-z][0-9*@$!]{1,3}[a-z]")


@dataclass
class ToxicityModel:
    lexicon: frozenset[bytes]
    forest: boosting.Forest


def lexicon_places(spaced: bytes, lexicon: frozenset[bytes]) -> list[tuple[int, bytes]]:
    """Where words of the lexicon stand in a text that holds letters and spaces only."""
    padded, places = b" " + spaced + b" ", []
    for word in lexicon.intersection(spaced.split()):
        at = padded.find(b" " + word + b" ")
        while at >= 0:
            places.append((at, word))
            at = padded.find(b" " + word + b" ", at + len(word) + 1)
    return places


def features(text: str, lexicon: frozenset[bytes]) -> list[float]:
    """The dense features of one text."""
    raw = text.encode("utf-8", "surrogatepass")
    low = raw.lower()
    plain = low.translate(PLAIN)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = int(seen[65:91].sum() + seen[97:123].sum() + seen[128:].sum())
    n = 1 + int(seen[[9, 10, 32]].sum())
    hits = lexicon_places(low.translate(SPACED), lexicon)
    hidden = len(lexicon_places(plain.translate(SPACED), lexicon)) - len(hits) if plain != low else 0
    near = sum(bool(SECOND_PERSON.search(low, max(0, at - NEAR), at + len(word) + NEAR)) for at, word in hits)
    return [
        1000 * len(hits) / n, float(min(len(hits), 20)), float(len({word for _, word in hits})), float(max(0, hidden)), near / max(1, len(hits)),
        int(seen[65:91].sum()) / max(1, letters), int(seen[33] + seen[63]) / n, int(seen[33:48].sum() + seen[58:65].sum()) / n,
        len(DISGUISED.findall(low)) / n, math.log(n),
    ]


def log_likelihood(a: Column | float, b: Column | float, toxic: Column | float, clean: Column | float) -> Column:
    """How much better the labels are told by a mark that a toxic and b clean texts bear than by no mark at all."""
    a, b, toxic, clean = (x if isinstance(x, Column) else F.lit(float(x)) for x in (a, b, toxic, clean))

    def part(n: Column, marked: Column, of: Column) -> Column:
        return F.when(n > 0, n * F.log(n * (toxic + clean) / (marked * of))).otherwise(0.0)

    return part(a, a + b, toxic) + part(b, a + b, clean)


def learn_lexicon(sample: DataFrame) -> list[str]:
    """The words that mark toxic training texts.

    Each word is judged alone, so words of a rare language count like those of a frequent one: the
    likelihood ratio of its document counts in both classes bounds how likely they are by chance. Near
    copies of a text count once, as their words say no more than those of one text.

    How small that chance must be is settled by cross-validation: words are learned without one part
    of the texts, and the level is taken whose words best tell the toxic texts of the parts left out.
    """
    single = near_duplicates.near_duplicate_groups(sample, "place").where("kept").select("place").distinct()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,})"), F.lit(1)))
    fold = F.pmod("place", F.lit(FOLDS)).cast("int").alias("fold")
    texts = stored(sample.dropDuplicates(["place"]).join(single, "place").select("place", fold, "label", words.alias("words")))
    held = texts.groupBy("fold").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).collect()
    # The lexicon of fold k is learned without the texts of fold k, the last one from all.
    totals = [[sum(r[side] for r in held if r["fold"] != k) for side in ("toxic", "clean")] for k in range(FOLDS + 1)]
    if not all(totals[FOLDS]):
        return []

    def within(k: int) -> Column:
        rest = F.col("fold") != k
        a, b = (F.sum(F.when(rest, x).otherwise(0)) for x in (F.col("label"), 1 - F.col("label")))
        return F.struct(F.lit(k).alias("fold"), a.alias("a"), b.alias("b"), F.lit(totals[k][0]).alias("toxic"), F.lit(totals[k][1]).alias("clean"))

    counted = texts.select("fold", "label", F.explode("words").alias("word")).groupBy("word").agg(F.array(*map(within, range(FOLDS + 1))).alias("parts"))
    learned = stored(
        counted.select("word", F.inline("parts")).where("a >= 5 and a * clean > 8 * b * toxic")
        .select("word", "fold", log_likelihood(F.col("a"), F.col("b"), F.col("toxic"), F.col("clean")).alias("gain")).where(F.col("gain") >= -math.log(CHANCES[0]))
    )
    strongest = texts.select("place", "fold", "label", F.explode("words").alias("word")).join(learned, ["word", "fold"]).groupBy("place", "label").agg(F.max("gain").alias("gain"))

    def told(chance: float) -> Column:
        a, b = (F.coalesce(F.sum(F.when(F.col("gain") >= -math.log(chance), x)), F.lit(0)) for x in (F.col("label"), 1 - F.col("label")))
        return log_likelihood(a, b, totals[FOLDS][0], totals[FOLDS][1]) + log_likelihood(totals[FOLDS][0] - a, totals[FOLDS][1] - b, *totals[FOLDS])

    merit = strongest.agg(*map(told, CHANCES)).first()
    best = max(range(len(CHANCES)), key=lambda k: (merit[k], k))
    return [r.word for r in learned.where((F.col("fold") == FOLDS) & (F.col("gain") >= -math.log(CHANCES[best]))).select("word").collect()]


def fit_toxicity(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit lexicon and trees on at most FIT_ROWS labelled texts, a fifth of them kept apart for the calibration.

    Only the text is a feature. Give the labels that may be learned from.
    """
    sample = boosting.labelled_sample(df, labels, id_col, text_col, label_col, FIT_ROWS)
    lexicon = frozenset(w.encode() for w in learn_lexicon(sample))
    x, y = boosting.sample_matrix(sample, lambda text: features(text, lexicon), FEATURES)
    apart = np.arange(len(y)) % 5 == 4
    forest = boosting.fit(x[~apart], y[~apart], {0: 1, 1: 1, 2: 1, 3: 1, 4: 1}, trees=40, depth=3, least=5, shrink=1.0)
    return ToxicityModel(lexicon, boosting.calibrate(forest, x[apart], y[apart]))


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from TOXIC on, else 0) to every row.

    Null texts are scored like empty ones. Existing columns of these names are replaced; the others stay.
    """
    rows = df.drop("score", "predicted")
    names, at = [*rows.columns, "score", "predicted"], rows.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                b = whole.slice(i, 1000)
                x = np.array([features(t or "", model.lexicon) for t in b.column(at).to_pylist()])
                score = model.forest.probability(x)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(score), pa.array((score >= TOXIC).astype(np.int32))], names)

    return rows.mapInArrow(run, StructType([*rows.schema.fields]).add("score", "double").add("predicted", "integer"))
