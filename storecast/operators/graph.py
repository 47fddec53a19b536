"""Connected components of a large undirected graph, as DataFrame rounds.

Uses the alternating *large-star* / *small-star* rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round is
an aggregation (each node's smallest neighbour) and a join; the edge set
shrinks towards one star per component, centred on the component's smallest
node, within O(log^2 n) rounds.  No round gathers a component, or a node's
neighbours, into one task: a hub node's edges stay spread over the join's
partitions (adaptive execution splits the skewed partition).  Each round's
edges are checkpointed to the shared checkpoint folder, which cuts the
lineage so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour-or-self."""
    both = _undirected(edges)
    low = both.groupBy("src").agg(F.min("dst").alias("_m"))
    joined = both.join(low, "src")
    return (joined.where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.least("_m", "src").alias("dst"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    both = _undirected(edges)
    down = both.where(F.col("dst") < F.col("src"))
    low = down.groupBy("src").agg(F.min("dst").alias("_m"))
    joined = down.join(low, "src")
    neighbours = joined.select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    selves = low.select("src", F.col("_m").alias("dst"))
    return (neighbours.unionByName(selves)
            .where(F.col("src") != F.col("dst"))
            .distinct())


def _fingerprint(edges: DataFrame) -> tuple[int, int, int]:
    """Edge count and two order-free hash summaries of the edge set."""
    h = F.xxhash64("src", "dst")
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.bit_xor(h), F.lit(0)).alias("x"),
                    F.coalesce(F.sum(F.pmod(h, F.lit(2_147_483_647))), F.lit(0)).alias("s")).first()
    return int(row["n"]), int(row["x"]), int(row["s"])


def connected_components(nodes: DataFrame, edges: DataFrame,
                         checkpoint: bool = True) -> DataFrame:
    """Smallest node of each node's component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (same
    type, no NULLs).  Returns ``id, component`` with one row per node; a node
    without edges is its own component.  Checkpointing needs the session's
    ``spark.checkpoint.dir``.
    """
    current = (edges.where(F.col("src") != F.col("dst"))
               .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
               .distinct())
    if checkpoint:
        current = current.checkpoint()
    previous = _fingerprint(current)
    while True:
        current = _small_star(_large_star(current))
        if checkpoint:
            current = current.checkpoint()
        now = _fingerprint(current)
        if now == previous:
            break
        previous = now
    # After convergence every component is a star: each non-centre node has
    # exactly one edge, to the centre, which is the component's smallest node.
    centre = current.groupBy("src").agg(F.min("dst").alias("component"))
    ids = nodes.select("id").distinct()
    return (ids.join(centre, ids["id"] == centre["src"], "left")
            .select("id", F.coalesce("component", "id").alias("component")))
