"""Connected components of a large undirected graph with the DataFrame API.

Alternating large-star and small-star rounds (Kiveris, Lattanzi, Mirrokni, Rastogi,
Vassilvitskii, "Connected Components in MapReduce and Beyond", SoCC 2014). Each round is
a few aggregations and equi-joins; the edge count never grows beyond the input's, and
the number of rounds is logarithmic in practice. Lineage is cut by a reliable
checkpoint every round. At the end every component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.session import ensure_checkpoint_dir


class ComponentsDidNotConverge(RuntimeError):
    """Raised instead of returning a partial labelling."""


def _canonical(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    return (
        edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
        .filter(F.col("lo") != F.col("hi"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionAll(
        e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )
    best = both.groupBy("u").agg(F.min("v").alias("m"))
    # Stored first: joined straight to its aggregate, a node with very many links would stay in one task.
    best = best.select("u", F.least("u", "m").alias("m")).checkpoint(eager=True)
    out = both.filter(F.col("v") > F.col("u")).join(best, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b")
    )
    return _canonical(out)


def _small_star(e: DataFrame) -> DataFrame:
    best = e.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint(eager=True)
    spokes = e.join(best, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centre = best.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionAll(centre))


def _is_star_forest(e: DataFrame) -> bool:
    roles = e.select(F.col("hi").alias("n"), F.lit(1).alias("h"), F.lit(0).alias("l")).unionAll(
        e.select(F.col("lo").alias("n"), F.lit(0).alias("h"), F.lit(1).alias("l"))
    )
    bad = (
        roles.groupBy("n")
        .agg(F.sum("h").alias("h"), F.sum("l").alias("l"))
        .filter((F.col("h") > 1) | ((F.col("h") > 0) & (F.col("l") > 0)))
    )
    return bad.isEmpty()


def connected_components(
    edges: DataFrame, src: str = "a", dst: str = "b", max_rounds: int = 60
) -> DataFrame:
    """``(node, component)`` for every node on an edge; component = smallest node label.

    Node labels may be any orderable type. Raises ``ComponentsDidNotConverge`` if
    ``max_rounds`` rounds do not reach a star forest.
    """
    # A plain reliable checkpoint: writing it re-runs only the round's last stage, which
    # reads the shuffle files the round already produced.
    ensure_checkpoint_dir(edges.sparkSession)
    e = _canonical(edges, src, dst).checkpoint(eager=True)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        if _is_star_forest(e):
            break
    else:
        raise ComponentsDidNotConverge(f"no star forest after {max_rounds} rounds")
    leaves = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centres = e.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return leaves.unionAll(centres)
