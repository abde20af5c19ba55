"""Connected components of a large undirected graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesift.llm.storage import keep


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges``; the component is its smallest node.

    Each pass hangs every node's larger neighbours, then its smaller ones, under the smallest node it
    knows. Paths shrink by a constant factor a pass, so chains of length n need about log n passes.
    Nodes are never gathered: a hub's neighbours stay separate rows, their minimum is a partial
    aggregate. Null ends and loops give no edge; an empty graph gives an empty result.
    """
    e = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .distinct()
    )
    state = keep(e)
    alone = state.where("u = v").select(F.col("u").alias("node"))
    stars = state.where("u > v")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = keep(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003)).first()
        if now == before or now[0] == 0:
            break
        before = now
    found = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    found = found.unionByName(roots)
    return found.unionByName(alone.join(found, "node", "left_anti").select("node", F.col("node").alias("component")))
