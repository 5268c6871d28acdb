"""The network of player moves between clubs, and club rank by PageRank over it.

An edge runs from the selling to the buying club and weighs the number of distinct
transfer rows between them. The edge table is built once by an aggregate with a
map-side partial step, so a club in a large share of all transfers never gathers raw
rows in one task. Each PageRank step is then one join of edges with current ranks and
one aggregate by target club.

Ranks hold one row per club. The total rank of clubs without outgoing edges, spread
evenly over all clubs, comes back with each step's convergence check as one number. They are broadcast to the edges only when their count is
within the lookup bound; above it the join shuffles on the source club, where adaptive
execution splits the partition of a club with very many edges. Each step is persisted
and every few steps written to the checkpoint folder, so lineage stays short and a lost
executor repeats at most those few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.lookups import MAX_BROADCAST_ROWS
from touchline.sources.workspace import checkpoint_root

DAMPING = 0.85
TOLERANCE = 1e-12
MAX_STEPS = 1000
CHECKPOINT_EVERY = 10


def transfer_edges(transfers: DataFrame) -> DataFrame:
    """(src, dst, weight): moves from the selling to the buying club, counted over
    distinct transfer rows with both clubs known and different."""
    return (
        transfers.distinct()
        .filter(
            F.col("from_club_id").isNotNull()
            & F.col("to_club_id").isNotNull()
            & (F.col("from_club_id") != F.col("to_club_id"))
        )
        .groupBy(F.col("from_club_id").alias("src"), F.col("to_club_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def network_nodes(edges: DataFrame) -> DataFrame:
    """(club_id, in_moves, out_moves): every club on an edge with its weights in and out."""
    out_w = edges.groupBy(F.col("src").alias("club_id")).agg(F.sum("weight").alias("out_moves"))
    in_w = edges.groupBy(F.col("dst").alias("club_id")).agg(F.sum("weight").alias("in_moves"))
    return in_w.join(out_w, "club_id", "full_outer").select(
        "club_id",
        F.coalesce("in_moves", F.lit(0)).cast("bigint").alias("in_moves"),
        F.coalesce("out_moves", F.lit(0)).cast("bigint").alias("out_moves"),
    )


def _step(ranks: DataFrame, links: DataFrame, n: int, dangling_mass: float, broadcast_ranks: bool) -> DataFrame:
    """One PageRank step from (club_id, rank) to (club_id, rank, prev, dangling).

    `links` holds every weighted edge as (src, dst, share) plus one zero-share row
    (club, club) per club, so the single join with the ranks also carries each club's
    own previous rank and the step refers to the previous ranks once; `dangling_mass`
    is the total rank of clubs without outgoing edges.
    """
    source = ranks.select(F.col("club_id").alias("src"), F.col("rank").alias("src_rank"))
    if broadcast_ranks:
        source = F.broadcast(source)
    flows = links.join(source, "src", "inner").groupBy(F.col("dst").alias("club_id")).agg(
        F.sum(F.col("src_rank") * F.col("share")).alias("inflow"),
        F.max(F.when(F.col("own"), F.col("src_rank"))).alias("prev"),
        F.max(F.when(F.col("own"), F.col("dangling"))).alias("dangling"),
    )
    return flows.select(
        "club_id",
        (F.lit((1.0 - DAMPING) / n) + F.lit(DAMPING) * (F.col("inflow") + F.lit(dangling_mass / n))).alias("rank"),
        "prev",
        "dangling",
    )


def pagerank(
    edges: DataFrame,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """(club_id, rank, in_moves, out_moves) for every club on a weighted edge.

    Power iteration from 1/N with damping 0.85; a club without outgoing edges spreads
    its rank evenly over all clubs. Steps repeat until the largest change of any rank
    is below `tolerance`. Ranks sum to 1.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.checkpoint(eager=True)
    nodes = network_nodes(edges).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("club_id", F.lit(0.0).alias("rank"), "in_moves", "out_moves")
    links = (
        edges.join(nodes.select(F.col("club_id").alias("src"), "out_moves"), "src", "inner")
        .select(
            "src",
            "dst",
            (F.col("weight") / F.col("out_moves")).alias("share"),
            F.lit(False).alias("own"),
            F.lit(None).cast("boolean").alias("dangling"),
        )
        .unionByName(
            nodes.select(
                F.col("club_id").alias("src"),
                F.col("club_id").alias("dst"),
                F.lit(0.0).alias("share"),
                F.lit(True).alias("own"),
                (F.col("out_moves") == 0).alias("dangling"),
            )
        )
        .checkpoint(eager=True)
    )
    broadcast_ranks = n <= max_broadcast_rows

    held = nodes.select("club_id", F.lit(1.0 / n).alias("rank")).persist()
    ranks = held
    dangling_mass = nodes.filter(F.col("out_moves") == 0).count() / n
    for i in range(1, max_steps + 1):
        nxt = _step(ranks, links, n, dangling_mass, broadcast_ranks)
        nxt = nxt.checkpoint(eager=True) if i % CHECKPOINT_EVERY == 0 else nxt.persist()
        change, dangling_mass = nxt.agg(
            F.max(F.abs(F.col("rank") - F.col("prev"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
        ).first()
        held.unpersist()
        held = nxt
        ranks = nxt.select("club_id", "rank")
        if change is None or change < tolerance:
            break
    return nodes.join(ranks, "club_id", "inner").select(
        "club_id", "rank", "in_moves", "out_moves"
    )


def transfer_network_rank(transfers: DataFrame) -> DataFrame:
    """PageRank of clubs over the network of player moves, with moves in and out."""
    return pagerank(transfer_edges(transfers))
