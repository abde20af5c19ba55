"""Order min-hash against a plain version that sorts all k-mers anew for every mark."""

import random
import re
import struct

import xxhash
from pyspark.sql import functions as F

from sitesift.llm.order_minhash import as_text, likeness, order_minhash


def spark_hash(*values):
    """Spark's xxhash64 of strings, 32-bit and 64-bit numbers."""
    seed = 42
    for kind, v in values:
        data = v.encode() if kind == "s" else struct.pack("<i" if kind == "i" else "<q", v)
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed - (1 << 64) if seed >> 63 else seed


def plain_fingerprint(text, k, picks, size):
    words = re.findall(r"[^\W_]{1,8}|[^\w\s]|_", text or "")
    seen, points = {}, []
    for at in range(len(words)):
        kmer = (words[at : at + k] + [""] * k)[:k]
        h = spark_hash(*[("s", w) for w in kmer]) >> 28
        nth = seen[h] = seen.get(h, -1) + 1
        if nth:
            h = spark_hash(("q", h), ("i", nth - 1)) >> 28
        points.append((h << 28 | at) % (1 << 64))
    found = []
    for mark in range(size):
        after = ((1 << 63) + mark * ((1 << 64) // size)) % (1 << 64)
        some = sorted(points, key=lambda p: (p - after) % (1 << 64))[:picks]
        in_order = sorted(some, key=lambda p: p & ((1 << 28) - 1))
        found.append(spark_hash(*[("q", p >> 28) for p in in_order]) & 0xFFFF)
    return found if points else []


def test_fingerprints_equal_the_plain_version(spark):
    draw = random.Random(2)
    words = ["on", "the", "Ölpreis", "constitutional", "a", "b", "ne,", "x-y", "\n", "-"]
    texts = [" ".join(draw.choices(words, k=n)) for n in (1, 2, 3, 5, 9, 40, 300, 3000)]
    texts += [None, "", " \n\t", "a", "a a a a a a", "-" * 50, "x" * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    for k, picks, size in ((3, 2, 16), (1, 3, 8), (2, 1, 64)):
        got = rows.select("id", order_minhash(F.col("text"), k, picks, size).alias("f")).collect()
        assert len(got) == len(texts)
        for r in got:
            assert r["f"] == plain_fingerprint(texts[r["id"]], k, picks, size), (r["id"], k, picks, size)


def test_likeness_falls_with_edits_and_with_moved_passages(spark):
    draw = random.Random(6)
    text = [f"w{draw.randrange(5000)}" for _ in range(2000)]
    moved = text[1000:] + text[:1000]
    shuffled = [w for at in range(0, 2000, 5) for w in text[(at * 397) % 2000 :][:5]]
    pairs = {
        "same": text, "spaced": text, "few": [w if i % 50 else "new" for i, w in enumerate(text)],
        "many": [w if i % 8 else "new" for i, w in enumerate(text)], "moved": moved, "shuffled": shuffled, "other": [w + "x" for w in text],
    }
    rows = [(name, " ".join(text), ("\n" if name == "spaced" else " ").join(other)) for name, other in pairs.items()]
    rows += [("empty", "", None), ("emptied", "a b", "")]
    got = spark.createDataFrame(rows, "name string, a string, b string").select(
        "name", likeness(order_minhash(F.col("a"), size=256), order_minhash(F.col("b"), size=256)).alias("like")
    )
    like = {r["name"]: r["like"] for r in got.collect()}
    assert like["same"] == like["spaced"] == like["empty"] == 1 and like["other"] == like["emptied"] == 0
    assert 1 > like["few"] > like["many"] > 0
    assert like["shuffled"] < like["moved"] < 1


def test_as_text(spark):
    row = spark.range(1).select(as_text(F.array(F.lit(1), F.lit(65535))).alias("a"), as_text(F.array().cast("array<int>")).alias("b")).first()
    assert tuple(row) == ("0001ffff", "")
