"""Iterative graph operators built from joins and aggregations.

Both operators keep one row per vertex and one per edge as DataFrames, run a
fixed plan per iteration and cut the growing lineage with reliable
checkpoints in the session's checkpoint folder, so a lost executor only
recomputes from the last checkpoint.  The only values that reach the driver
are a change count or a single sum per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelens.session import checkpoint_root


HUB_PARTS = 64  # at most so many tasks share the links of one vertex


def undirected(edges: DataFrame) -> DataFrame:
    """Both orientations of every (src, dst) link, without self-loops or repeats."""
    forward = edges.select("src", "dst")
    backward = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return forward.unionByName(backward).where(F.col("src") != F.col("dst")).distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    """(src, dst) in both directions for undirected pairs (a, b), without self-loops."""
    forward = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    backward = pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    return forward.unionByName(backward).where(F.col("src") != F.col("dst")).distinct()


def _with_smallest(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """``links`` with the ``_m`` of their ``src``.

    A contracted component hangs on one vertex.  So links are joined by ``src`` and
    a part of it, and each ``_m`` is copied to those parts that its vertex has.
    """
    parts = links.withColumn("_part", F.pmod(F.xxhash64("dst"), F.lit(HUB_PARTS)))
    copies = parts.select("src", "_part").distinct().groupBy("src").agg(
        F.collect_set("_part").alias("_parts"))
    minima = smallest.join(copies, on="src").select("src", "_m", F.explode("_parts").alias("_part"))
    return parts.join(minima, on=["src", "_part"]).drop("_part")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    smallest = links.groupBy("src").agg(F.min("dst").alias("_m")).select(
        "src", F.least("src", "_m").alias("_m"))
    moved = _with_smallest(links, smallest).where(F.col("dst") > F.col("src"))
    return _both_ways(moved.select(F.col("dst").alias("a"), F.col("_m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    lower = links.where(F.col("dst") < F.col("src"))
    smallest = lower.groupBy("src").agg(F.min("dst").alias("_m"))
    moved = _with_smallest(lower, smallest).select(F.col("dst").alias("a"), F.col("_m").alias("b"))
    own = smallest.select(F.col("src").alias("a"), F.col("_m").alias("b"))
    return _both_ways(moved.unionByName(own))


def connected_components(vertices: DataFrame, edges: DataFrame,
                         max_iterations: int = 200) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    ``vertices`` has an ``id`` column, ``edges`` has ``src`` and ``dst``
    (direction is ignored).  Rounds alternate the large-star and small-star
    steps of Kiveris et al. (2014): each rewires links so every component
    contracts towards a star around its smallest vertex, which takes about
    logarithmically many rounds however long the paths in the graph are.
    Each round's links are checkpointed; rounds stop when a round leaves
    the links unchanged.  A vertex then belongs to the smallest vertex among
    itself and its neighbours; a vertex without links is its own component.
    """
    checkpoint_root(vertices.sparkSession)
    links = _both_ways(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).checkpoint()
    for _ in range(max_iterations):
        rewired = _small_star(_large_star(links).checkpoint()).checkpoint()
        before = links.select("src", "dst", F.lit(True).alias("_old"))
        after = rewired.select("src", "dst", F.lit(True).alias("_new"))
        changed = before.join(after, on=["src", "dst"], how="full_outer").where(
            F.col("_old").isNull() | F.col("_new").isNull()).count()
        links = rewired
        if changed == 0:
            centres = links.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("_m"))
            labelled = vertices.select("id").distinct().join(centres, on="id", how="left")
            return labelled.select("id", F.least("id", F.coalesce("_m", "id")).alias("component"))
    raise RuntimeError(f"components did not settle within {max_iterations} rounds")


def connected_components_by_labels(vertices: DataFrame, edges: DataFrame,
                                   max_iterations: int = 100,
                                   checkpoint_every: int = 1) -> DataFrame:
    """The same labels by min-label propagation.

    ``vertices`` has an ``id`` column, ``edges`` has ``src`` and ``dst``
    (direction is ignored).  Each round a vertex takes the smallest label
    among itself and its neighbours; rounds stop when no label changes, which
    takes about as many rounds as the graph's diameter.  Each round carries a
    vertex's previous label along, so the change count is read from the
    round's own (checkpointed) result.
    """
    checkpoint_root(vertices.sparkSession)
    links = undirected(edges).checkpoint()
    labels = vertices.select("id", F.col("id").alias("component")).distinct().checkpoint()
    for iteration in range(1, max_iterations + 1):
        offered = links.join(labels.withColumnRenamed("id", "dst"), on="dst").select(
            F.col("src").alias("id"), "component", F.lit(None).cast("string").alias("_old"))
        own = labels.select("id", "component", F.col("component").alias("_old"))
        best = own.unionByName(offered).groupBy("id").agg(
            F.min("component").alias("component"), F.max("_old").alias("_old"))
        if iteration % checkpoint_every == 0:
            best = best.checkpoint()
        changed = best.where(F.col("component") < F.col("_old")).count()
        labels = best.select("id", "component")
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle within {max_iterations} rounds")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-5, check_every: int = 10,
             max_iterations: int = 1000) -> DataFrame:
    """Stationary scores of a random walk that follows an out-link with
    probability ``damping`` and otherwise jumps to a uniform vertex; a vertex
    without out-links jumps uniformly.  Scores sum to 1.

    The walk's scores are proportional to y = 1 + damping * P^T y, where P
    spreads a vertex's value evenly over its out-links and lets the value of
    vertices without out-links vanish; normalising y afterwards restores the
    mass of those vertices.  Iterating y needs no global value per round, and
    a vertex without in-links keeps y = 1, so each round only carries the
    values of link targets: one join and one aggregation over the links.
    Every ``check_every`` rounds the values are checkpointed and iteration
    stops once the largest relative change over those rounds is below
    ``tolerance``; with the walk contracting by ``damping`` per round, the
    remaining error is then about a quarter of ``tolerance``.
    """
    checkpoint_root(vertices.sparkSession)
    nodes = vertices.select("id").distinct()
    links = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    # Links are laid out by source once, and each round's join reuses that layout
    # instead of moving the links again.  A checkpoint only remembers its layout
    # when it is written without adaptive execution.
    conf = vertices.sparkSession.conf
    partitions = int(conf.get("spark.sql.shuffle.partitions"))
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        weighted = (links.join(degree, on="src")
                    .select("src", "dst", (F.lit(1.0) / F.col("_out")).alias("_w"))
                    .repartition(partitions, "src").checkpoint())
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)

    def step(values: DataFrame) -> DataFrame:
        sources = weighted.join(values.withColumnRenamed("id", "src"), on="src", how="left")
        spread = sources.groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("_w") * F.coalesce("y", F.lit(1.0))).alias("_in"))
        return spread.select("id", (F.lit(1.0) + F.lit(damping) * F.col("_in")).alias("y"))

    values = step(weighted.select(F.col("dst").alias("id")).distinct()
                  .withColumn("y", F.lit(1.0))).checkpoint()
    checked = values
    for iteration in range(2, max_iterations + 1):
        values = step(values)
        if iteration % check_every == 0:
            values = values.checkpoint()
            change = values.alias("n").join(checked.alias("o"), on="id").agg(
                F.max(F.abs(F.col("n.y") - F.col("o.y")) / F.col("n.y"))).first()[0]
            checked = values
            if change is None or change < tolerance:
                break
    else:
        raise RuntimeError(f"scores did not settle within {max_iterations} rounds")
    full = nodes.join(values, on="id", how="left").select(
        "id", F.coalesce("y", F.lit(1.0)).alias("y")).checkpoint()
    total = full.agg(F.sum("y")).first()[0]
    return full.select("id", (F.col("y") / F.lit(total)).alias("score"))
