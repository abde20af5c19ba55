"""The word index: its rows against plain counts, and how much of it one word needs."""

import math
import re
from collections import Counter

from sitesift.operators.word_index import documents_with, read_index, word_weights, write_index

DOCS = [("u1", "Über uns", "wir über alles, wir_2"), ("u2", None, "ALLES\n alles 7"), ("u3", "alles", None), ("u4", "", "")]


def test_index(spark, tmp_path):
    path = str(tmp_path / "index")
    write_index(word_weights(spark.createDataFrame(DOCS, "url string, title string, body_text string")), path)
    words = {u: Counter(re.findall(r"\w+", f"{t or ''} {b or ''}".lower())) for u, t, b in DOCS}
    held = Counter(w for c in words.values() for w in c)
    want = {(w, u): (n, held[w], round(n * math.log(4 / held[w]), 9)) for u, c in words.items() for w, n in c.items()}
    got = {(r["word"], r["url"]): (r["occurrences"], r["documents"], round(r["weight"], 9)) for r in read_index(spark, path).collect()}
    assert got == want

    one = documents_with(spark, path, "Alles")
    assert {r["url"] for r in one.collect()} == {"u1", "u2", "u3"}
    assert len(one.inputFiles()) > 0
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "PushedFilters: [IsNotNull(word), EqualTo(word,alles)]" in plan
