"""Link ranks against the solution of the dense equations."""

import random

import numpy as np

from sitesift.operators.ranks import page_links, rank_pages


def test_ranks_solve_the_equations(spark):
    draw = random.Random(1)
    n = 90
    links = {(i, j) for i in range(n) if i % 10 for j in draw.sample(range(i % 3, n, 3), draw.choice([1, 2, 9])) if i != j}
    out = np.bincount([i for i, _ in links], minlength=n)
    moves = np.zeros((n, n))
    for i, j in links:
        moves[j, i] = 1 / out[i]
    moves[:, out == 0] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    pages = spark.createDataFrame([(str(i),) for i in range(n)], "url string")
    rows = [(str(i), str(j)) for i, j in links] * 2 + [("1", "1"), ("1", "gone"), ("gone", "1")]
    found = page_links(spark.createDataFrame(rows, "src_url string, dst_url string"), pages)
    got = {int(r["url"]): (r["rank"], r["in_links"]) for r in rank_pages(pages, found).collect()}
    assert len(got) == n
    assert sum(abs(got[i][0] - want[i]) for i in range(n)) < 1e-8
    assert [got[i][1] for i in range(n)] == np.bincount([j for _, j in links], minlength=n).tolist()


def test_pages_without_links(spark):
    none = spark.createDataFrame([], "src string, dst string")
    assert [tuple(r) for r in rank_pages(spark.createDataFrame([("a",), ("b",)], "url string"), none).select("rank", "in_links").collect()] == [(0.5, 0)] * 2
    assert rank_pages(spark.createDataFrame([], "url string"), none).collect() == []
