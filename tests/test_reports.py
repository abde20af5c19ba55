"""Site reports: the salted per-group top-k equals a plain sort, also for one very large group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sitesift.jobs import top_per_group


def test_top_per_group_matches_sort(spark):
    rng = random.Random(3)
    # Made-up counts: one hot host with many keywords (with ties), and a few small hosts.
    rows = [("hot.example", f"kw{i}", rng.randint(1, 30)) for i in range(3000)]
    rows += [(f"h{j}.example", f"kw{i}", rng.randint(1, 5)) for j in range(5) for i in range(rng.randint(0, 30))]
    df = spark.createDataFrame(rows, "host string, keyword string, pages bigint")
    got = {(r.host, r["rank"]): (r.keyword, r.pages)
           for r in top_per_group(df, "host", [F.col("pages").desc(), F.col("keyword")], 20).collect()}
    want = {}
    for host in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == host), key=lambda r: (-r[2], r[1]))[:20]
        for i, r in enumerate(ranked):
            want[(host, i + 1)] = (r[1], r[2])
    assert got == want
