"""Quality verdicts: exact base counts of every text, and boosted trees over document statistics.

Words are runs of characters other than the ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.llm import boosting

SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Labelled rows that a model is fitted on at most, drawn by a hash of the id.
FIT_ROWS = 20_000
#: A text is rejected when the trees give good quality less than this probability.
LEAST_GOOD = 0.4

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Statistics that the trees see, and whether a rise may only lower the verdict.
STATISTICS = {
    "words": 0, "word_length": 0, "symbols_per_char": -1, "repeated_lines": -1, "repeated_words": -1, "capitals": -1, "digits": 0,
    "marks": -1, "words_a_line": 0, "distinct_words": 0, "wide_letters": 0, "short_words": 0,
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    key = np.zeros(n, np.uint64)
    for j in range(WINDOW):
        key = (key ^ (key >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + h[j : j + n]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    if not same.any():
        return 0
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    cover = np.zeros(len(words) + 1, np.int64)
    cover[starts] += 1
    cover[starts + WINDOW] -= 1
    return int((np.cumsum(cover)[:-1] > 0).sum())


def measure(text: str) -> tuple[list[int], list[float]]:
    """The base counts of a text, and its statistics for the trees."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # splits bytes at ASCII white space only
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars = len(text) - int(seen[[9, 10, 11, 12, 13, 32]].sum())
    symbols = int(seen[list(SYMBOLS.encode())].sum())
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    counts = [len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)]
    n, c = max(1, len(words)), max(1, chars)
    capitals, small = int(seen[65:91].sum()), int(seen[97:123].sum())
    marks = int(seen[33:48].sum() + seen[58:65].sum())
    return counts, [
        np.log1p(len(words)), chars / n, symbols / c, counts[3] / max(1, len(lines)), counts[4] / n, capitals / max(1, capitals + small),
        int(seen[48:58].sum()) / c, marks / c, len(words) / max(1, len(lines)), len(set(words)) / n, int(seen[128:].sum()) / c,
        np.count_nonzero(np.fromiter(map(len, words), np.int64, len(words)) <= 2) / n,
    ]


def fit_quality(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> boosting.Forest:
    """Fit the trees on at most FIT_ROWS labelled texts; Spark tasks compute their statistics."""
    sample = boosting.labelled_sample(df, labels, id_col, text_col, label_col, FIT_ROWS)
    x, y = boosting.sample_matrix(sample, lambda text: measure(text)[1], len(STATISTICS))
    return boosting.fit(x, y, {i: way for i, way in enumerate(STATISTICS.values()) if way})


def judge_quality(df: DataFrame, model: boosting.Forest, text_col: str = "text") -> DataFrame:
    """Add the base counts, ``base_failed``, ``good`` (probability of good quality) and ``kept`` to every row.

    A text fails the base rules with fewer than 20 words, or with over 30 % of its words in repeated
    windows of eight words. ``kept`` is false for these, otherwise the verdict of the trees. Null and
    empty texts have no words and fail. Existing columns of these names are replaced; the others stay.
    """
    added = {**dict.fromkeys(COUNTS, pa.int64()), "base_failed": pa.bool_(), "good": pa.float64(), "kept": pa.bool_()}
    rows = df.drop(*added)
    names, at = [*rows.columns, *added], rows.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 1000):
                b = whole.slice(i, 1000)
                found = [measure(t or "") for t in b.column(at).to_pylist()]
                counts = np.array([c for c, _ in found]).reshape(-1, len(COUNTS))
                good = model.probability(np.array([s for _, s in found]))
                failed = (counts[:, 0] < 20) | (100 * counts[:, 4] > 30 * counts[:, 0])
                columns = [*counts.T, failed, good, ~failed & (good >= LEAST_GOOD)]
                yield pa.RecordBatch.from_arrays([*b.columns, *(pa.array(c, k) for c, k in zip(columns, added.values()))], names)

    kinds = {pa.int64(): "long", pa.bool_(): "boolean", pa.float64(): "double"}
    schema = StructType([*rows.schema.fields])
    for name, kind in added.items():
        schema = schema.add(name, kinds[kind])
    return rows.mapInArrow(run, schema)
