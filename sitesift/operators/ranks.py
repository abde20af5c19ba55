"""Link ranks of pages: how likely a reader is on a page who follows links at random.

The ranks solve r = (1 - d)/N + d * (links into the page carry their pages' ranks in equal shares, and pages
without links spread theirs over all pages). Leaving out what the pages without links spread only scales the
solution, so that part is left out of the steps and made up for at the end.

A step is a join of ranks with links and a sum by target. Plain steps shrink the error by d each, and slowly
where sites hardly link to each other. After a few steps their results are therefore combined into the vector
with the smallest change (a small least-squares problem over their dot products), and steps go on from there.
The sum of all changes in a step bounds what is missing to the solution: it is at most d / (1 - d) times as much.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesift.session import materialize

STEPS = 10


def page_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct links between two different pages: src, dst.

    links: src_url, dst_url. pages: url, unique.
    """
    pairs = links.select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst")).filter("src != dst").distinct()
    return pairs.join(pages.select(F.col("url").alias("src")), "src", "left_semi").join(pages.select(F.col("url").alias("dst")), "dst", "left_semi")


def rank_pages(pages: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """Every page's rank and its number of links from other pages: url, rank, in_links.

    pages: url, unique. links: src, dst (from ``page_links``). The ranks sum to 1, and all their errors
    together are at most ``tolerance``. An empty table gives an empty result.
    """
    links = materialize(links)
    shares = materialize(links.join(links.groupBy("src").agg(F.count("*").alias("out")), "src"))
    incoming = links.groupBy(F.col("dst").alias("url")).agg(F.count("*").alias("in_links"))
    pages = materialize(pages.select("url").join(incoming, "url", "left").select("url", F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links")))
    count = pages.count()
    if not count:
        return pages.select("url", F.lit(0.0).alias("rank"), "in_links")
    base = (1 - damping) / count

    state = pages.withColumn("v0", F.lit(1.0 / count))
    while True:
        for i in range(STEPS):
            sent = shares.join(state.select(F.col("url").alias("src"), f"v{i}"), "src").groupBy(F.col("dst").alias("url")).agg(
                F.sum(F.col(f"v{i}") / F.col("out")).alias("got")
            )
            state = materialize(
                state.join(sent, "url", "left").withColumn(f"v{i + 1}", base + damping * F.coalesce("got", F.lit(0.0))).drop("got")
            )
        changes = [F.col(f"v{i + 1}") - F.col(f"v{i}") for i in range(STEPS)]
        products = [F.sum(a * b) for i, a in enumerate(changes) for b in changes[: i + 1]]
        total, last, *found = state.agg(F.sum(f"v{STEPS}"), F.sum(F.abs(changes[-1])), *products).first()
        # Scaling to a sum of 1 at most doubles the error relative to that sum.
        if 2 * last * damping / (1 - damping) <= tolerance * total:
            return state.select("url", (F.col(f"v{STEPS}") / total).alias("rank"), "in_links")
        gram = np.zeros((STEPS, STEPS))
        gram[np.tril_indices(STEPS)] = found
        gram = gram + np.tril(gram, -1).T
        # Weights with the sum 1 for which the weighted change is smallest; the changes are scaled to like sizes first.
        size = np.sqrt(np.diag(gram))
        weights = np.linalg.lstsq(gram / np.outer(size, size), 1 / size, rcond=1e-13)[0] / size if size.all() else np.eye(STEPS)[-1]
        weights = weights / weights.sum()
        mixed = sum(float(w) * F.col(f"v{i + 1}") for i, w in enumerate(weights))
        state = state.select("url", "in_links", mixed.alias("v0"))
