"""Players with the most similar playing record, by an index of the space of records.

Players with the same record are one point. The points of a position are cut at medians
into *cells* of near ones; the cuts come from a sample, and every point is then placed by
them. A point first finds its neighbours in its own cell. The distance of the farthest of them rules
out all cells beyond it, so only the few cells that a closer player could be in are searched as well.
The result is exact, whatever the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.workspace import saved

#: Points that a cell should hold, and those that the cuts are taken from.
CELL, SAMPLE = 1000, 100_000


def playing_records(players: DataFrame, appearances: DataFrame, min_minutes: int) -> DataFrame:
    """player_id, position and record: goals, assists and yellow cards per 90 minutes and
    minutes per appearance, each divided by its standard deviation over all players."""
    totals = appearances.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("minutes_played", "goals", "assists", "yellow_cards")]
    )
    rates = [(F.col(c) * 90 / F.col("minutes_played")).alias(c) for c in ("goals", "assists", "yellow_cards")]
    known = players.filter(F.col("position").isNotNull()).select("player_id", "position").dropDuplicates(["player_id"])
    rated = saved(
        totals.filter(F.col("minutes_played") >= min_minutes).join(known, "player_id")
        .select("player_id", "position", *rates, (F.col("minutes_played") / F.col("n")).alias("minutes")),
        "similar_players",
    )
    features = ("goals", "assists", "yellow_cards", "minutes")
    spread = rated.agg(*[F.stddev_pop(c).alias(c) for c in features], *[F.min(c).alias(f"min_{c}") for c in features], *[F.max(c).alias(f"max_{c}") for c in features]).first()
    scaled = [F.col(c) / F.lit(spread[c]) if spread[f"min_{c}"] != spread[f"max_{c}"] else F.lit(0.0) for c in features]
    return rated.select("player_id", "position", F.array(*scaled).alias("record"))


class Cells:
    """A binary tree of cuts; the node after n is 2n + 1 on the low side and 2n + 2 on the high side."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axis, self.cut = np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
        parts = [sample]
        for node in range(2**depth - 1):
            part = parts[node]
            if len(part):
                self.axis[node] = np.argmax(np.ptp(part, axis=0))
                self.cut[node] = np.median(part[:, self.axis[node]])
            high = part[:, self.axis[node]] > self.cut[node]
            parts += [part[~high], part[high]]

    def reached(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of points and the cells that may hold something within each one's radius; below 0 only its own."""
        at, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            beyond = points[at, self.axis[node]] - self.cut[node]
            high = beyond > 0
            both = np.abs(beyond) <= radius[at]
            at = np.concatenate([at, at[both]])
            node = np.concatenate([2 * node + 1 + high, (2 * node + 2 - high)[both]])
        return at, node - (2**self.depth - 1)


def nearest(points: np.ndarray, records: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """For each point the distances and ids of the k nearest of the players with these records."""
    distances, players = [], []
    for start in range(0, len(points), 256):
        away = np.sqrt(((points[start : start + 256, None] - records[None]) ** 2).sum(axis=2))
        near = np.argpartition(away, k - 1, axis=1)[:, :k] if len(ids) > k else np.tile(np.arange(len(ids)), (len(away), 1))
        order = np.argsort(np.take_along_axis(away, near, axis=1), axis=1)
        near = np.take_along_axis(near, order, axis=1)
        distances += [*np.take_along_axis(away, near, axis=1)]
        players += [*ids[near]]
    return pd.DataFrame({"distances": distances, "players": players})


def similar_players(players: DataFrame, appearances: DataFrame, k: int = 5, min_minutes: int = 450) -> DataFrame:
    """For each player with at least `min_minutes` minutes, the `k` players of the same position
    whose record is nearest, by Euclidean distance; fewer if the position has fewer others.

    Of players with equal records, k + 1 stand for all as neighbours, which changes no distance.
    """
    records = saved(playing_records(players, appearances, min_minutes), "similar_players")
    same = ["position", "record"]
    order = F.row_number().over(Window.partitionBy(*same).orderBy("player_id"))
    stand_ins = records.withColumn("_n", order).filter(F.col("_n") <= k + 1)
    points = saved(stand_ins.groupBy(*same).agg(F.collect_list("player_id").alias("members"), F.min("player_id").alias("point")), "similar_players")

    cells: dict[str, Cells] = {}
    sizes = dict(points.groupBy("position").count().collect())
    share = min(1.0, SAMPLE / max(1, sum(sizes.values())))
    sample = points.sample(share, 7).limit(2 * SAMPLE).select("position", "record").toPandas()
    for position, n in sizes.items():
        some = sample.loc[sample["position"] == position, "record"].tolist()
        depth = max(0, int(np.ceil(np.log2(min(n / CELL, max(1, len(some) / 8))))))
        cells[position] = Cells(np.array(some, float).reshape(-1, 4), depth)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["cell"] = 0
            for position, part in batch.groupby("position"):
                own = np.array(part["record"].tolist())
                batch.loc[part.index, "cell"] = cells[position].reached(own, np.full(len(own), -1.0))[1]
            yield batch

    row = "position string, record array<double>, members array<bigint>, point bigint, cell bigint"
    placed = saved(points.mapInPandas(place, row), "similar_players")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        count = held["members"].map(len).to_numpy()
        return nearest(
            np.array(asked["record"].tolist()), np.repeat(np.array(held["record"].tolist()), count, axis=0),
            np.concatenate(held["members"].tolist()), k + 1,
        )

    def own_cell(held: pd.DataFrame) -> pd.DataFrame:
        near = search(held, held)
        radius = np.array([d[-1] if len(d) > k else np.inf for d in near["distances"]])
        at, cell = cells[held["position"].iloc[0]].reached(np.array(held["record"].tolist()), radius)
        others = pd.Series(cell).groupby(at).agg(lambda reached: reached[reached != held["cell"].iloc[0]].tolist())
        return pd.concat([held[["position", "record", "point"]].reset_index(drop=True), near, others.rename("others")], axis=1)

    found = "distances array<double>, players array<bigint>"
    first = saved(
        placed.groupBy("position", "cell").applyInPandas(own_cell, f"position string, record array<double>, point bigint, {found}, others array<bigint>"),
        "similar_players",
    )

    def other_cell(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame(columns=["position", "point", "distances", "players"], dtype=object)
        return pd.concat([asked[["position", "point"]].reset_index(drop=True), search(asked, held)], axis=1)

    more = first.select("position", "record", "point", F.explode("others").alias("cell")).groupBy("position", "cell")
    more = more.cogroup(placed.groupBy("position", "cell")).applyInPandas(other_cell, f"position string, point bigint, {found}")
    near = F.arrays_zip(F.col("distances").alias("distance"), F.col("players").alias("player_id"))
    every = first.select("position", "point", "distances", "players").unionByName(more).groupBy("position", "point").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list(near))), 1, k + 1).alias("near")
    )
    of_player = records.join(points.select(*same, "point"), same).join(every, ["position", "point"])
    others = F.slice(F.filter("near", lambda n: n["player_id"] != F.col("player_id")), 1, k)
    return of_player.select("player_id", F.posexplode(others).alias("rank", "other")).select(
        "player_id", (F.col("rank") + 1).cast("bigint").alias("rank"), F.col("other.player_id").alias("similar_player_id"), "other.distance"
    )
