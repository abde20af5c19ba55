"""Bounded breadth-first crawl and unbounded reachability, checked against a plain-Python queue."""

from __future__ import annotations

import random
from collections import deque

from sitesift.operators.crawl import crawl_sites, shortest_depth
from sitesift.sources.rules import Rules


def python_crawl(start, edges, ok, max_pages, max_depth, skip):
    visited, order, queued = {}, [], {start}
    q = deque([(start, 0)])
    while q and len(order) < max_pages:
        url, d = q.popleft()
        if url in visited or d > max_depth or skip(url):
            continue
        visited[url] = d
        order.append(url)
        if url in ok:
            for dst in edges.get(url, []):
                if dst not in visited and dst not in queued:
                    queued.add(dst)
                    q.append((dst, d + 1))
    return {u: (visited[u], i + 1, u in ok) for i, u in enumerate(order)}


def _graph(seed_count=6, nodes=40, rng=None):
    rng = rng or random.Random(7)
    seeds, edges, ok = [], [], set()
    for s in range(1, seed_count + 1):
        host = f"http://s{s}.example"
        urls = [f"{host}/p{i}" for i in range(nodes)]
        ok.update(u for u in urls if rng.random() < 0.85)
        for i, u in enumerate(urls):
            for pos, j in enumerate(rng.sample(range(nodes), rng.randint(0, 5))):
                edges.append((s, u, urls[j], pos))
        seeds.append((s, urls[0], rng.choice([1, 3, 10, 100]), rng.choice([0, 1, 2, 6])))
    return seeds, edges, ok


def test_crawl_matches_queue(spark):
    seeds, edges, ok = _graph()
    seeds_df = spark.createDataFrame(seeds, "seed_id bigint, start_url string, max_pages int, max_depth int")
    edges_df = spark.createDataFrame(edges, "seed_id bigint, src_url string, dst_url string, link_pos int")
    ok_df = spark.createDataFrame([(u,) for u in sorted(ok)], "url string")
    got = crawl_sites(seeds_df, edges_df, ok_df, Rules()).collect()
    by_seed = {}
    for r in got:
        by_seed.setdefault(r.seed_id, {})[r.url] = (r.depth, r.ord, r.fetched_ok)
    for seed_id, start, max_pages, max_depth in seeds:
        adj = {}
        for s, src, dst, pos in sorted(edges, key=lambda e: e[3]):
            if s == seed_id:
                adj.setdefault(src, [])
                if dst not in adj[src]:
                    adj[src].append(dst)
        want = python_crawl(start, adj, ok, max_pages, max_depth, lambda u: False)
        assert by_seed.get(seed_id, {}) == want, seed_id


def test_shortest_depth_is_bfs_distance(spark):
    seeds, edges, ok = _graph(seed_count=3)
    seeds_df = spark.createDataFrame(seeds, "seed_id bigint, start_url string, max_pages int, max_depth int")
    edges_df = spark.createDataFrame(edges, "seed_id bigint, src_url string, dst_url string, link_pos int")
    got = {(r.seed_id, r.url): r.hops for r in shortest_depth(seeds_df, edges_df, Rules()).collect()}
    for seed_id, start, _, _ in seeds:
        dist, q = {start: 0}, deque([start])
        while q:
            u = q.popleft()
            for s, src, dst, _ in edges:
                if s == seed_id and src == u and dst not in dist:
                    dist[dst] = dist[u] + 1
                    q.append(dst)
        assert {u: h for (s, u), h in got.items() if s == seed_id} == dist


def test_skip_matching_seed_gives_empty_crawl(spark, rules):
    seeds = spark.createDataFrame(
        [(1, "http://h.example/login", 10, 3), (2, "http://h.example/#main", 10, 3)],
        "seed_id bigint, start_url string, max_pages int, max_depth int")
    edges = spark.createDataFrame(
        [(1, "http://h.example/login", "http://h.example/a", 0), (2, "http://h.example/", "http://h.example/a", 0)],
        "seed_id bigint, src_url string, dst_url string, link_pos int")
    ok = spark.createDataFrame([("http://h.example/login",), ("http://h.example/",)], "url string")
    got = sorted((r.seed_id, r.url, r.depth, r.ord) for r in crawl_sites(seeds, edges, ok, rules).collect())
    assert got == [(2, "http://h.example/", 0, 1), (2, "http://h.example/a", 1, 2)]
