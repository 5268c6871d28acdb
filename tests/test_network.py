"""Club PageRank over player moves, against a brute-force power iteration."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from touchline.operators import network
from touchline.plans import jobs
from touchline.schemas import SOURCE_SCHEMAS
from touchline.sources.tables import read_source


def brute_force_rank(rows):
    """PageRank by dense power iteration over the edge rule, in plain numpy."""
    moves = {}
    for r in set(rows):
        src, dst = r[3], r[4]
        if src is None or dst is None or src == dst:
            continue
        moves[(src, dst)] = moves.get((src, dst), 0) + 1
    clubs = sorted({c for e in moves for c in e})
    if not clubs:
        return {}
    idx = {c: i for i, c in enumerate(clubs)}
    n = len(clubs)
    w = np.zeros((n, n))
    for (s, d), k in moves.items():
        w[idx[s], idx[d]] = k
    out_w = w.sum(axis=1)
    in_w = w.sum(axis=0)
    dangling = out_w == 0
    share = np.divide(w, out_w[:, None], out=np.zeros_like(w), where=out_w[:, None] > 0)
    r = np.full(n, 1.0 / n)
    while True:
        nxt = 0.15 / n + 0.85 * (r @ share + r[dangling].sum() / n)
        if np.abs(nxt - r).max() < 1e-12:
            r = nxt
            break
        r = nxt
    return {c: (r[idx[c]], int(in_w[idx[c]]), int(out_w[idx[c]])) for c in clubs}


def _check(got, want):
    assert set(got) == set(want)
    for c, (rank, moves_in, moves_out) in want.items():
        g = got[c]
        assert g[1:] == (moves_in, moves_out)
        assert g[0] == pytest.approx(rank, abs=1e-10)
    assert sum(g[0] for g in got.values()) == pytest.approx(1.0, abs=1e-9)


def test_rank_on_built_rows(spark):
    d = dt.date(2020, 7, 1)
    # Made-up transfers: a repeated row, a self-move, unknown clubs, a club that only
    # buys (no outgoing edge) and a pair moving players both ways.
    rows = [
        (1, d, "20/21", 10, 20, None, None, None, None, "a"),
        (1, d, "20/21", 10, 20, None, None, None, None, "a"),
        (2, d, "20/21", 10, 20, None, None, None, None, "b"),
        (3, d, "20/21", 20, 10, None, None, None, None, "c"),
        (4, d, "20/21", 20, 30, None, None, None, None, "d"),
        (5, d, "20/21", 30, 30, None, None, None, None, "e"),
        (6, d, "20/21", None, 40, None, None, None, None, "f"),
        (7, d, "20/21", 40, None, None, None, None, None, "g"),
        (8, d, "20/21", 50, 30, None, None, None, None, "h"),
    ]
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["transfers"])
    got = {r.club_id: (r.rank, r.in_moves, r.out_moves) for r in network.transfer_network_rank(df).collect()}
    _check(got, brute_force_rank(rows))
    assert got[30][2] == 0


def test_rank_on_no_moves(spark):
    df = spark.createDataFrame([], SOURCE_SCHEMAS["transfers"])
    assert network.transfer_network_rank(df).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rank_on_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = [tuple(r) for r in read_source(spark, root, "transfers").collect()]
    result = jobs.transfer_network_rank(spark, root)
    assert result.columns == ["club_id", "rank", "in_moves", "out_moves"]
    got = {r.club_id: (r.rank, r.in_moves, r.out_moves) for r in result.collect()}
    _check(got, brute_force_rank(rows))
