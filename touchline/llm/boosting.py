"""Gradient-boosted trees for two classes, fitted on a bounded sample and scored by numpy node arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 64


@dataclass
class Forest:
    """All trees flattened into one set of node arrays; a leaf points to itself.

    ``knots`` and ``levels`` map raw scores to calibrated probabilities.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float
    depth: int
    knots: np.ndarray | None = None
    levels: np.ndarray | None = None

    def raw(self, x: np.ndarray) -> np.ndarray:
        """Summed leaf values (log odds) of each row of ``x``."""
        rows = np.arange(len(x))[:, None]
        at = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return self.base + self.value[at].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        raw = self.raw(x)
        return 1 / (1 + np.exp(-raw)) if self.knots is None else np.interp(raw, self.knots, self.levels)


def fit(
    x: np.ndarray, y: np.ndarray, monotone: dict[int, int] | None = None, trees: int = 60, depth: int = 4, rate: float = 0.15,
    least: int = 20, shrink: float = 5.0,
) -> Forest:
    """Fit trees to 0/1 labels with logistic loss.

    ``monotone`` gives features whose rise may only raise (1) or only lower (-1) the score. Splits
    against that are refused, and the leaves on either side of a split on such a feature stay on
    their side of its middle value. Without rows, or with one class only, the forest is a constant.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots = []
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(1) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)]) if len(x) else np.zeros((x.shape[1], 0), int)
    score = np.full(len(y), base)

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[rows], hessian[rows]
        total_g, total_h = g.sum(), h.sum()
        me = len(nodes)
        nodes.append([0, np.inf, me, me, rate * float(np.clip(total_g / (total_h + shrink), low, high))])
        best = (1e-6, None)
        if level < depth and len(rows) >= 2 * least:
            for f, of in enumerate(binned):
                b = of[rows]
                gl, hl, nl = (np.cumsum(np.bincount(b, w, BINS))[:-1] for w in (g, h, None))
                gr, hr = total_g - gl, total_h - hl
                wl, wr = np.clip(gl / (hl + shrink), low, high), np.clip(gr / (hr + shrink), low, high)
                gain = gl**2 / (hl + shrink) + gr**2 / (hr + shrink) - total_g**2 / (total_h + shrink)
                gain[(nl < least) | (len(rows) - nl < least) | ((monotone or {}).get(f, 0) * (wr - wl) < 0)] = 0
                gain[len(edges[f]) :] = 0
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (gain[k], (f, k, (wl[k] + wr[k]) / 2))
        if best[1]:
            f, k, middle = best[1]
            side, way = binned[f][rows] <= k, (monotone or {}).get(f, 0)
            left = grow(rows[side], level + 1, middle if way < 0 else low, middle if way > 0 else high)
            right = grow(rows[~side], level + 1, middle if way > 0 else low, middle if way < 0 else high)
            nodes[me][:4] = [f, edges[f][k], left, right]
        else:
            score[rows] += nodes[me][4]
        return me

    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-score))
        gradient, hessian = y - p, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
    table = np.array(nodes or [[0, np.inf, 0, 0, 0]], dtype=float)
    return Forest(
        table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4],
        np.array(roots or [0]), base, depth,
    )


def calibrate(forest: Forest, x: np.ndarray, y: np.ndarray) -> Forest:
    """Isotonic calibration on rows that the trees have not seen: pool neighbours until the label shares rise."""
    order = np.argsort(forest.raw(x), kind="stable")
    raw = forest.raw(x)[order]
    pools: list[list[float]] = []  # sum of labels, rows, sum of raw scores
    for label, at in zip(y[order], raw):
        pools.append([float(label), 1.0, float(at)])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if pools:
        share = sum(p[0] for p in pools) / sum(p[1] for p in pools)
        # Ten rows of the overall share steady the small pools at both ends.
        forest.knots = np.array([-50.0, *(p[2] / p[1] for p in pools), 50.0])
        levels = [(p[0] + 10 * share) / (p[1] + 10) for p in pools]
        forest.levels = np.maximum.accumulate(np.array([levels[0] * 0.5, *levels, (1 + levels[-1]) / 2]))
    return forest


def labelled_sample(df: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts, drawn by a hash of the id: columns text, label, place (the hash).

    Ids and labels decide only which texts are read. Rows without an id or label are never drawn.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(id_col, F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("place"))
        .dropDuplicates([id_col]).orderBy("place").limit(rows)
    )
    # ``rows`` bounds this side, so it may be sent to every executor.
    return df.select(id_col, F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(chosen), id_col).select("text", "label", "place")


def sample_matrix(sample: DataFrame, measure: Callable[[str], list[float]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The features and labels of a bounded sample, in the order of its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = pa.array([measure(t) for t in b.column(0).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([x, b.column(1), b.column(2)], ["x", "label", "place"])

    got = sample.mapInArrow(run, "x array<double>, label int, place long").toPandas().sort_values("place", kind="stable")
    return np.array(got.x.tolist(), float).reshape(len(got), width), got.label.to_numpy()
