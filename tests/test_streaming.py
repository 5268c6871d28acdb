"""Streaming jobs: input split into files delivered in shuffled order, one file per
micro-batch, with re-delivered events and a restart from saved progress; the final
state must equal the whole-table answer."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.conftest import duck_for
from touchline.plans import jobs
from touchline.sources.tables import read_source
from touchline.streaming import jobs as streaming
from touchline.streaming.jobs_sql import STREAM_LIVE_SCORES_SQL, VALUATION_UPSERT_SQL


def split_table(src: str, table: str, dest: str, parts: int, seed: int = 7, repeat_first: bool = False) -> list[str]:
    """Write a table's rows in shuffled order as `parts` files; optionally deliver the
    first file's rows again as an extra file."""
    t = pq.read_table(f"{src}/{table}.parquet")
    import numpy as np

    order = np.random.default_rng(seed).permutation(t.num_rows)
    t = t.take(order)
    os.makedirs(dest, exist_ok=True)
    names = []
    step = max(1, -(-t.num_rows // parts))
    for i in range(parts):
        chunk = t.slice(i * step, step)
        name = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(chunk, name)
        names.append(name)
    if repeat_first:
        pq.write_table(t.slice(0, step), f"{dest}/part-{parts:03d}-again.parquet")
    return names


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_live_scores_match_whole_table(spark, request, tmp_path, folder):
    root = request.getfixturevalue(folder)
    src = str(tmp_path / "events")
    split_table(root, "game_events", src, parts=4, repeat_first=True)
    games = read_source(spark, root, "games")
    out = streaming.stream_live_scores(spark, src, "*.parquet", games, str(tmp_path / "work"), files_per_batch=1)
    assert_matches_sql(out, duck_for(root), STREAM_LIVE_SCORES_SQL)


def test_live_scores_restart_counts_each_event_once(spark, sf001, tmp_path):
    src = tmp_path / "events"
    staging = tmp_path / "staging"
    names = split_table(sf001, "game_events", str(staging), parts=4)
    os.makedirs(src)
    games = read_source(spark, sf001, "games")
    work = str(tmp_path / "work")
    for n in names[:2]:
        os.link(n, src / os.path.basename(n))
    streaming.stream_live_scores(spark, str(src), "*.parquet", games, work, files_per_batch=1).collect()
    for n in names[2:]:
        os.link(n, src / os.path.basename(n))
    # the first file delivered again under a new name: its events must not count twice
    os.link(names[0], src / "late-copy.parquet")
    out = streaming.stream_live_scores(spark, str(src), "*.parquet", games, work, files_per_batch=1)
    assert_matches_sql(out, duck_for(sf001), STREAM_LIVE_SCORES_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_leaderboard_equals_batch(spark, request, tmp_path, folder):
    root = request.getfixturevalue(folder)
    src = str(tmp_path / "games")
    split_table(root, "games", src, parts=5)
    out = streaming.stream_leaderboard(
        spark, src, "*.parquet", read_source(spark, root, "competitions"), read_source(spark, root, "name_cache"),
        read_source(spark, root, "club_pages"), str(tmp_path / "work"), files_per_batch=1,
    )
    assert_rows_equal(out.collect(), jobs.leaderboard(spark, root).collect())


def test_stream_leaderboard_restart(spark, sf001, tmp_path):
    src = tmp_path / "games"
    names = split_table(sf001, "games", str(tmp_path / "staging"), parts=4)
    os.makedirs(src)
    args = (read_source(spark, sf001, "competitions"), read_source(spark, sf001, "name_cache"),
            read_source(spark, sf001, "club_pages"), str(tmp_path / "work"))
    for n in names[:3]:
        os.link(n, src / os.path.basename(n))
    streaming.stream_leaderboard(spark, str(src), "*.parquet", *args, files_per_batch=1).collect()
    os.link(names[3], src / os.path.basename(names[3]))
    out = streaming.stream_leaderboard(spark, str(src), "*.parquet", *args, files_per_batch=1)
    assert_rows_equal(out.collect(), jobs.leaderboard(spark, sf001).collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_valuation_upsert_keeps_newest(spark, request, tmp_path, folder):
    root = request.getfixturevalue(folder)
    src = str(tmp_path / "valuations")
    split_table(root, "player_valuations", src, parts=4)
    work = str(tmp_path / "work")
    out = streaming.valuation_upsert(spark, src, "*.parquet", work, files_per_batch=1)
    assert_matches_sql(out, duck_for(root), VALUATION_UPSERT_SQL)
    # starting again from the saved progress changes nothing
    again = streaming.valuation_upsert(spark, src, "*.parquet", work, files_per_batch=1)
    assert_matches_sql(again, duck_for(root), VALUATION_UPSERT_SQL)
