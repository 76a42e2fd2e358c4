"""Graph jobs on DataFrames: connected components and PageRank.

Both iterate joins and grouped aggregates until a fixed point. The iterated
state is written with a reliable ``checkpoint()`` into the session's
checkpoint folder (every round for components, every block of iterations for
PageRank), so plans stay small and a lost executor recomputes little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.session import checkpoint_root


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbourhood member."""
    m = e.groupBy("src").agg(F.min("dst").alias("mn")).select("src", F.least("mn", "src").alias("m"))
    out = e.join(m, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    smaller = e.where(F.col("dst") < F.col("src"))
    m = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    out = smaller.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")) \
        .union(m.select("src", F.col("m").alias("dst")))
    return _undirected(out)


def _edge_state(e: DataFrame) -> tuple[int, int | None]:
    """Size and order-free checksum of an edge set."""
    return tuple(e.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(src, dst))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph: the smallest node id in it.

    Alternates the large-star and small-star steps (Kiveris et al., 2014) until
    the edge set stops changing, which takes O(log^2 n) rounds; at that point
    each component is a star around its smallest node. A round reads its input
    edges several times, so every round's edges are checkpointed: the next
    round's plan then starts from a stored table instead of the whole history.
    Equal size and checksum of two successive edge sets end the search.
    Use BIGINT node ids: they are shuffled in every round, and a hot star centre
    is a hot join key that adaptive skew handling splits.
    Returns (node, component) for every node that has an edge to another one.
    """
    checkpoint_root(edges.sparkSession)
    e = _undirected(edges).checkpoint(eager=True)
    state = _edge_state(e)
    while state[0]:
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        before, state = state, _edge_state(e)
        if state == before:
            break
    return (e.groupBy("src").agg(F.min("dst").alias("mn"))
            .select(F.col("src").alias("node"), F.least("mn", "src").alias("component")))


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Connected components of a bipartite graph given as (left, right) edges.

    Left and right values are numbered once, so that the search itself moves
    BIGINT ids only (a value in both roles gives two nodes). Every node is
    labelled with the smallest left value (in byte order) of its component.
    Returns (left labels, right labels) with column ``label``.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(left, right).distinct()
    # Numbers are stored before use: a recomputed task may number its rows anew.
    lefts = (pairs.select(left).distinct()
             .select(left, (F.monotonically_increasing_id() * 2).alias("l_id")).checkpoint(eager=True))
    rights = (pairs.select(right).distinct()
              .select(right, (F.monotonically_increasing_id() * 2 + 1).alias("r_id")).checkpoint(eager=True))
    numbered = pairs.join(lefts, left).join(rights, right)
    comp = connected_components(numbered.select(F.col("l_id").alias("src"), F.col("r_id").alias("dst")))
    comp = comp.checkpoint(eager=True)
    in_left = lefts.join(comp.withColumnRenamed("node", "l_id"), "l_id").select(left, "component")
    label = in_left.groupBy("component").agg(F.min(left).alias("label"))
    in_right = rights.join(comp.withColumnRenamed("node", "r_id"), "r_id").select(right, "component")
    return (in_left.join(label, "component").select(left, "label"),
            in_right.join(label, "component").select(right, "label"))


def component_sizes(left_labels: DataFrame, right_labels: DataFrame, left: str) -> DataFrame:
    """Per left node: its component label and the numbers of left and right nodes in it."""
    lefts = left_labels.groupBy("label").agg(F.count(F.lit(1)).alias("agents"))
    rights = right_labels.groupBy("label").agg(F.count(F.lit(1)).alias("addresses"))
    return (left_labels.join(lefts, "label").join(rights, "label", "left")
            .select(left, F.col("label").alias("component"), "agents",
                    F.coalesce(F.col("addresses"), F.lit(0).cast("long")).alias("addresses")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000,
             block: int = 4) -> DataFrame:
    """PageRank over distinct directed edges (src, dst) with dangling mass spread evenly.

    r(v) = (1 - d)/N + d * (sum over u->v of r(u)/out(u) + sum over dangling u of r(u)/N).

    The iteration runs on the equivalent "leaky" system x = (1 - d)/N + d * M x,
    where dangling mass is simply lost, and the result is normalised at the end:
    r = x / sum(x) solves the equation above exactly. Without a per-iteration
    dangling total, ``block`` iterations chain into one plan, and the state is
    checkpointed after each block. Starting from x = (1 - d)/N, no node's value ever
    falls, so the growth of sum(x) over a block is the L1 change that decides
    convergence.

    Edges are hash-partitioned by source and the rank vector by node with the
    same partitioning, so the per-iteration join needs no exchange and each
    iteration shuffles once (the contributions, grouped by target). Adaptive
    re-planning is paused inside the loop so that this co-partitioning holds.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _pagerank(edges, damping, tol, max_iter, block)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", aqe)


def _pagerank(edges: DataFrame, damping: float, tol: float, max_iter: int, block: int) -> DataFrame:
    e = edges.select("src", "dst").distinct()
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    # Checkpointed inputs are plan leaves, which keeps each iteration's plan small.
    weighted = (e.join(out_deg, "src").select("src", "dst", (1.0 / F.col("out")).alias("w"))
                .repartition("src").checkpoint(eager=True))
    nodes = (e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
             .repartition("node").checkpoint(eager=True))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    x = nodes.select("node", F.lit(base).alias("x"))
    mass = 1.0 - damping
    for _ in range(0, max_iter, block):
        for _ in range(block):
            contrib = (weighted.join(x.select(F.col("node").alias("src"), "x"), "src")
                       .groupBy("dst").agg(F.sum(F.col("x") * F.col("w")).alias("c")))
            x = (nodes.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
                 .select("node", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("x")))
        x = x.checkpoint(eager=True)
        before, mass = mass, x.agg(F.sum("x")).first()[0]
        if mass - before <= tol * mass:
            break
    else:
        raise RuntimeError(f"no convergence within {max_iter} iterations")
    return x.select("node", (F.col("x") / F.lit(mass)).alias("rank"))
