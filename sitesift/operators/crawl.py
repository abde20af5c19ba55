"""Bounded breadth-first crawls over the captured link graph, one round per depth level.

Each round is a handful of set operations over every seed at once:

    frontier(level d, fetched) ⋈ edges  →  left-anti visited  →  first discovery per target
    (smallest parent ord, then link position)  →  consecutive ord per seed  →  cut at max_pages

Ordering within a level equals the FIFO order of the queue: depth, then parent's ord, then link
position. A level is at most max_pages rows per seed, because its parents were capped, so the
per-seed ranking window is bounded by configuration and not by data size. The visited set is
checkpointed every round (reliable checkpoint in the cluster's checkpoint folder) so lineage never
grows with the number of rounds. The loop ends when no seed gains a page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitesift.functions.urls import first_skip_rule, normalize_url
from sitesift.session import materialize
from sitesift.sources.rules import Rules


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df)


def crawl_sites(seeds: DataFrame, edges: DataFrame, ok_urls: DataFrame, rules: Rules,
                max_rounds: int | None = None) -> DataFrame:
    """Visit order and depth of every seed's bounded crawl.

    seeds: seed_id, start_url, max_pages, max_depth. edges: seed_id, src_url, dst_url, link_pos
    (from ``link_graph``). ok_urls: url (normalised urls with a successful capture).
    Columns: seed_id, url, depth, ord, fetched_ok.
    """
    spark: SparkSession = seeds.sparkSession
    caps = seeds.select("seed_id", "max_pages", "max_depth")
    ok = _cut(ok_urls.select("url", F.lit(True).alias("fetched_ok")))  # every round reads it, not the captures
    start = seeds.select(
        "seed_id", normalize_url(F.col("start_url")).alias("url"), "max_pages", "max_depth"
    ).filter(first_skip_rule(F.col("url"), rules.skip_patterns).isNull()
             & (F.col("max_pages") >= 1) & (F.col("max_depth") >= 0))
    visited = start.select(
        "seed_id", "url", F.lit(0).alias("depth"), F.lit(1).cast("bigint").alias("ord")
    ).join(ok, "url", "left").select(
        "seed_id", "url", "depth", "ord", F.coalesce(F.col("fetched_ok"), F.lit(False)).alias("fetched_ok")
    )
    visited = _cut(visited)
    edges = _cut(edges.select("seed_id", "src_url", "dst_url", "link_pos"))
    depth = 0
    while max_rounds is None or depth < max_rounds:
        counts = visited.groupBy("seed_id").agg(F.max("ord").alias("seen"))
        frontier = (
            visited.filter((F.col("depth") == depth) & F.col("fetched_ok"))
            .join(caps, "seed_id")
            .join(counts, "seed_id")
            .filter((F.col("max_depth") > depth) & (F.col("seen") < F.col("max_pages")))
            .select("seed_id", F.col("url").alias("src_url"), F.col("ord").alias("parent_ord"),
                    "seen", "max_pages")
        )
        cand = frontier.join(edges, ["seed_id", "src_url"]).join(
            visited.select("seed_id", F.col("url").alias("dst_url")), ["seed_id", "dst_url"], "left_anti"
        )
        first = cand.groupBy("seed_id", "dst_url").agg(
            F.min(F.struct("parent_ord", "link_pos")).alias("o"),
            F.first("seen").alias("seen"), F.first("max_pages").alias("max_pages"),
        ).select("seed_id", "dst_url", "o.parent_ord", "o.link_pos", "seen", "max_pages")
        # Queue order is (parent ord, link position). Ranking all of a hot seed's targets in one
        # window would put them in one task, so rank in two bounded steps: new targets per parent
        # (a window over the parents of one seed, at most max_pages rows since the level was
        # capped), then targets within one parent (at most that page's links).
        per_parent = first.groupBy("seed_id", "parent_ord").agg(
            F.count("*").alias("k"), F.first("seen").alias("seen"), F.first("max_pages").alias("max_pages"))
        earlier = Window.partitionBy("seed_id").orderBy("parent_ord").rowsBetween(Window.unboundedPreceding, -1)
        per_parent = per_parent.withColumn("before", F.coalesce(F.sum("k").over(earlier), F.lit(0))).filter(
            F.col("seen") + F.col("before") < F.col("max_pages")
        ).select("seed_id", "parent_ord", "before")
        in_parent = Window.partitionBy("seed_id", "parent_ord").orderBy("link_pos")
        new = first.join(per_parent, ["seed_id", "parent_ord"]).withColumn(
            "ord", (F.col("seen") + F.col("before") + F.row_number().over(in_parent)).cast("bigint")
        ).filter(F.col("ord") <= F.col("max_pages")).select(
            "seed_id", F.col("dst_url").alias("url"), F.lit(depth + 1).alias("depth"), "ord")
        new = new.join(ok, "url", "left").select(
            "seed_id", "url", "depth", "ord", F.coalesce(F.col("fetched_ok"), F.lit(False)).alias("fetched_ok")
        )
        new = _cut(new)
        if new.isEmpty():
            break
        visited = _cut(visited.unionByName(new))
        depth += 1
    return visited.select("seed_id", "url", F.col("depth").cast("int"), "ord", "fetched_ok")


def shortest_depth(seeds: DataFrame, edges: DataFrame, rules: Rules) -> DataFrame:
    """Fewest link hops from each seed's start url to every reachable page (no caps).

    Rounds continue until no new page is reached; only pages with a successful capture have
    out-edges, which ``edges`` already encodes.
    """
    start = seeds.select("seed_id", normalize_url(F.col("start_url")).alias("url")).filter(
        first_skip_rule(F.col("url"), rules.skip_patterns).isNull()
    )
    reached = _cut(start.select("seed_id", "url", F.lit(0).alias("hops")))
    edges = _cut(edges.select("seed_id", "src_url", "dst_url"))
    frontier = reached
    hops = 0
    while True:
        nxt = (
            frontier.select("seed_id", F.col("url").alias("src_url"))
            .join(edges, ["seed_id", "src_url"])
            .select("seed_id", F.col("dst_url").alias("url"))
            .distinct()
            .join(reached.select("seed_id", "url"), ["seed_id", "url"], "left_anti")
            .select("seed_id", "url", F.lit(hops + 1).alias("hops"))
        )
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        reached = _cut(reached.unionByName(nxt))
        frontier = nxt
        hops += 1
    return reached.select("seed_id", "url", F.col("hops").cast("int"))


def crawl_summary(seeds: DataFrame, visited: DataFrame) -> DataFrame:
    """Per seed (empty crawls included): collected, fetched, failed, deepest, capped."""
    agg = visited.groupBy("seed_id").agg(
        F.count("*").alias("collected"),
        F.count_if(F.col("fetched_ok")).alias("fetched"),
        F.max("depth").alias("deepest"),
    )
    j = seeds.select("seed_id", "max_pages").join(agg, "seed_id", "left")
    collected = F.coalesce(F.col("collected"), F.lit(0)).cast("bigint")
    fetched = F.coalesce(F.col("fetched"), F.lit(0)).cast("bigint")
    return j.select(
        "seed_id", collected.alias("collected"), fetched.alias("fetched"),
        (collected - fetched).alias("failed"), F.col("deepest").cast("int").alias("deepest"),
        (collected == F.col("max_pages")).alias("capped"),
    )


def depth_of(captures: DataFrame, seeds: DataFrame, visited: DataFrame) -> DataFrame:
    """Depth of each capture's url in the crawl of its seed; 0 and visited=false when not reached."""
    caps = captures.filter(F.col("seed_id").isNotNull()).select(
        "capture_id", "seed_id", normalize_url(F.col("url")).alias("url")
    ).dropDuplicates(["capture_id"]).join(seeds.select("seed_id"), "seed_id", "left_semi")
    return caps.join(visited.select("seed_id", "url", "depth"), ["seed_id", "url"], "left").select(
        "capture_id", "seed_id",
        F.coalesce(F.col("depth"), F.lit(0)).cast("int").alias("depth"),
        F.col("depth").isNotNull().alias("visited"),
    )
