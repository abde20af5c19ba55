import hashlib
from collections import Counter

import numpy as np

from sitesift.llm import fuse_filter
from sitesift.llm.exact_dedup import exact_duplicates


def test_filter_finds_all_keys_and_few_others():
    rng = np.random.default_rng(5)
    for n in (1, 2, 5, 60, 20_000):
        keys = np.unique(rng.integers(-(2**63), 2**63 - 1, n))
        stored = fuse_filter.build(keys)
        assert fuse_filter.contains(keys, *stored).all()
        assert fuse_filter.contains(rng.integers(-(2**63), 2**63 - 1, 50_000), *stored).mean() < 0.01


def test_groups_across_snapshot_and_batch(spark):
    schema = "doc_id long, text string, kept string"
    old = [(1, "a  b", ""), (2, "a\tb", ""), (3, "c", ""), (4, None, ""), (5, "x" * 100_000, "")]
    new = [(10, "a\nb", ""), (11, "d", ""), (12, "d", ""), (12, "d", ""), (13, "", ""), (None, "e", ""), (None, "e", ""), (14, "C", ""), (None, "c", "")]
    rows = exact_duplicates(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == Counter([
        (1, 1, 3, True), (2, 1, 3, False), (10, 1, 3, False), (3, 3, 2, True), (None, 3, 2, False), (4, 4, 2, True), (13, 4, 2, False),
        (5, 5, 1, True), (11, 11, 3, True), (12, 11, 3, False), (12, 11, 3, False), (14, 14, 1, True), (None, None, 2, True), (None, None, 2, False),
    ])
    assert {r.text_sha256 for r in rows if r.doc_id in (1, 2, 10)} == {hashlib.sha256(b"a b").hexdigest()}


def test_empty_sides(spark):
    schema = "doc_id long, text string"
    some, none = spark.createDataFrame([(1, "a"), (2, "a")], schema), spark.createDataFrame([], schema)
    for snapshot, incoming, n in ((some, none, 2), (none, some, 2), (none, none, 0)):
        rows = exact_duplicates(snapshot, incoming).collect()
        assert len(rows) == n and sum(r.kept for r in rows) == min(n, 1)
