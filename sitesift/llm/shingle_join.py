"""Near-duplicate documents: an exact Jaccard self-join on word shingles that returns components.

A document's set holds its distinct runs of ``width`` words; two documents link when the sets'
Jaccard similarity reaches ``percent``/100. Links are found through prefixes under several global
orders of the shingles:

1. Documents with the same set form one class and take part once.
2. Under the order of the shingles' hashes, similar sets have many common shingles among the first ones.
   Only this prefix, a quarter of a set and ``SPARE`` shingles more, is compared between documents.
3. Within the prefix, shingles of one class only are dropped and the others ranked, rarest first. The sizes
   of two sets fix how many common shingles their prefixes must have, and so the latest rank that the
   rarest of them can take in either. Joining on shingles under that condition gives all candidates;
   passages that many documents hold stand at the end of the order, out of reach.
4. A candidate must also share a shingle in the prefixes under the descending hash order before the whole
   sets, built again from the texts of candidates only, are compared.

Groups of thousands of near copies would still give all their pairs. So each shingle first links its
group to one central member, the components of those links are found, and only then do the members of
*different* components meet. What this skips is already connected, so components stay exact. In large groups
they meet only if sketches of their whole sets allow it: each shingle flips one bit of a sketch, so two sets
differ in at least as many shingles as their sketches do in bits.

Sets hold 64-bit hashes. Two different shingles or sets share one with a probability of about
n^2 / 2^65 for n of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitesift.llm.components import connected_components
from sitesift.llm.storage import keep

#: Shingles in a prefix beyond those that it needs. More of them make candidates fewer and prefixes longer.
SPARE = 128
#: Prefixes hold 48 bits of each hash, which shuffle smaller; a false meeting costs a comparison at most.
_SHORT = (1 << 48) - 1
#: 64-bit words of a sketch, and the size from which a shingle's group uses them.
SKETCH, CROWD = 16, 16
_SET = "class long, n long, shingles array<long>"


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words of one text.

    Words are what ASCII white space separates, with A-Z lower-cased. A shorter text is one run of all
    its words; a text without words, or null, has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.int64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(h) - width + 1)
    out = np.full(runs, min(width, len(h)), np.uint64)
    for i in range(min(width, len(h))):
        # a different odd factor at each step makes the hash depend on the order of the words
        out = (out ^ h[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15 + 2 * i)
        out ^= out >> np.uint64(29)
    return np.unique(out.view(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    """A bit for each value of the lowest bits of a hash: whether an odd number of shingles has it."""
    return np.packbits(np.bincount(shingles & (64 * SKETCH - 1), minlength=64 * SKETCH) & 1).tobytes()


def _described(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The size of each text's set, a hash of the set that names its class, and the set's sketch."""
    for batch in batches:
        sets = (shingle_hashes(t, width) for t in batch.column(2).to_pylist())
        found = [(len(s), xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None, _sketch(s)) for s in sets]
        sizes, classes, sketches = zip(*found, strict=True) if found else ((), (), ())
        words = pa.array(np.frombuffer(b"".join(sketches), "<i8"))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * SKETCH, pa.int32()), words),
            ],
            ["doc_id", "version", "n_shingles", "class", "sketch"],
        )


def _outside(n: Column, percent: int) -> Column:
    """How many shingles at the end of a set of size n its prefix leaves out."""
    return F.greatest(F.ceil(n * percent / 100 - F.lit(1e-9)) - SPARE, F.lit(0))


def _sets(batches: Iterator[pa.RecordBatch], width: int, percent: int, whole: bool) -> Iterator[pa.RecordBatch]:
    """Each class, the size of its set, and the set's shingles: all, or those of its prefix. A task gives each class once."""
    seen: set[int] = set()
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            found = {}
            for text in batch.column(0).slice(at, 512).to_pylist():
                if len(s := shingle_hashes(text, width)) and (name := xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63)) not in seen:
                    found[name] = s
            if not found:
                continue
            seen.update(found)
            classes, sets = list(found), list(found.values())
            left_out = [0 if whole else max(0, -(-len(s) * percent // 100) - SPARE) for s in sets]
            parts = sets if whole else [(s[: len(s) - n] >> 16) & _SHORT for s, n in zip(sets, left_out, strict=True)]
            ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(classes, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts))),
                ],
                ["class", "n", "shingles"],
            )


def _least_common(n: Column, m: Column, percent: int) -> Column:
    """The fewest common shingles with which sets of sizes n and m reach the similarity."""
    return F.ceil((n + m) * F.lit(percent) / F.lit(100 + percent) - F.lit(1e-9))


def _in_reach(x: str, y: str, percent: int) -> Column:
    """Whether a shingle can be the rarest common one in the prefixes of x and y."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    o = _least_common(n, m, percent) - F.greatest(_outside(n, percent), _outside(m, percent))
    sizes = F.least(n, m) * 100 >= F.greatest(n, m) * percent
    return sizes & (F.col(f"{x}.rank") <= F.col(f"{x}.shared") - o + 1) & (F.col(f"{y}.rank") <= F.col(f"{y}.shared") - o + 1)


def _may_be_alike(x: str, y: str, percent: int) -> Column:
    """Whether the sketches of x and y differ in no more bits than similar sets may in shingles."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    bits = sum((F.bit_count(F.get(f"{x}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{y}.sketch", F.lit(i)))) for i in range(SKETCH)), F.lit(0))
    return bits <= n + m - 2 * _least_common(n, m, percent)


def _verified(pairs: DataFrame, by_class: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar enough."""
    pairs = keep(pairs)
    needed = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    versions = by_class.join(needed, "class").select("version")
    whole = (
        texts.join(versions, "version", "left_semi").dropDuplicates(["version"]).select("text")
        .mapInArrow(lambda batches: _sets(batches, width, percent, whole=True), _SET)
        .dropDuplicates(["class"])
    )
    whole = keep(whole)

    def last(side: str) -> Column:
        size = (F.size(f"{side}.shingles") - _least_common(F.size("x.shingles"), F.size("y.shingles"), percent) + 1).cast("int")
        return F.slice(f"{side}.shingles", -size, size)

    joined = (
        pairs.join(whole.select(F.col("class").alias("a"), F.struct("shingles").alias("x")), "a")
        .join(whole.select(F.col("class").alias("b"), F.struct("shingles").alias("y")), "b")
        .where(F.arrays_overlap(last("x"), last("y")))
        .withColumn("o", F.size(F.array_intersect("x.shingles", "y.shingles")))
    )
    return joined.where(F.col("o") * 100 >= (F.size("x.shingles") + F.size("y.shingles") - F.col("o")) * percent).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Ids can be of any type with an order. ``component_id`` is the smallest id that links reach, the document's own included. A row without
    words has no shingles and is its own component. Rows that repeat an id are separate documents; a
    component that has only rows without an id has a null ``component_id``. An empty table gives an
    empty result. Other columns of ``docs`` are not read.
    """
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("version"), text.alias("text"))
    schema = T.StructType([texts.schema["doc_id"]]).add("version", "long").add("n_shingles", "long").add("class", "long").add("sketch", T.ArrayType(T.LongType()))
    sets = keep(texts.mapInArrow(lambda batches: _described(batches, width), schema))
    # One row for each class, so that later joins never meet the copies of a set that many documents have.
    by_class = keep(
        sets.where("n_shingles > 0").groupBy("class")
        .agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"), F.min("version").alias("version"), F.max("n_shingles").alias("n"), F.min("sketch").alias("sketch"))
    )

    # Shingles of more than one class. Copies of one set give a shingle equal smallest and largest class.
    rows = texts.select("text").mapInArrow(lambda batches: _sets(batches, width, percent, whole=False), _SET)
    group = Window.partitionBy("shingle")
    shared = (
        rows.select("class", F.explode("shingles").alias("shingle"))
        .select("class", "shingle", F.count("*").over(group).alias("uses"), F.min("class").over(group).alias("low"), F.max("class").over(group).alias("high"))
        .where("low < high")
    )
    # One row for each class that shares enough to have a partner at all: one of the smallest size allowed.
    smallest = F.ceil(F.col("n") * percent / 100 - F.lit(1e-9))
    enough = F.greatest(F.least(F.lit(SPARE), F.ceil(smallest * percent / 100 - F.lit(1e-9))), F.lit(1))
    classes = keep(
        shared.select("class", "shingle", "uses")
        .distinct()
        .groupBy("class")
        .agg(F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("ranked"))
        .join(by_class.select("class", "n"), "class")
        .withColumn("shared", F.size("ranked"))
        .where(F.col("shared") >= enough)
        .select(
            "class", "n", "shared",
            F.expr("aggregate(ranked, 0D, (s, r) -> s + r.uses)").alias("weight"),
            F.slice("ranked.shingle", F.lit(1), (F.col("shared") - enough + 1).cast("int")).alias("prefix"),
        )
    )
    postings = classes.select(
        "class", "n", "shared", (F.col("weight") / F.col("n")).alias("centre"), F.posexplode("prefix").alias("rank", "shingle")
    ).withColumn("rank", F.col("rank") + 1)

    # First links: each shingle's group to its most central member, whose own shingles are the most used.
    fields = F.struct("centre", "class", "n", "shared", "rank")
    hubs = postings.groupBy("shingle").agg(F.max(fields).alias("y"), F.count("*").alias("size")).where("size > 1")
    to_hub = (
        postings.alias("x").join(hubs.select("shingle", "y"), "shingle")
        .where(F.col("x.class") != F.col("y.class")).where(_in_reach("x", "y", percent))
        .select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b"))
        .distinct()
    )
    first = keep(_verified(to_hub, by_class, texts, width, percent))
    parts = connected_components(first).select(F.col("node").alias("class"), F.col("component").alias("part"))

    # Then members of different components: of each group, all outside the hub's component meet the rest.
    placed = keep(
        postings.join(parts, "class", "left")
        .select("shingle", "class", "n", "shared", "centre", "rank", F.coalesce("part", "class").alias("part"))
    )
    main = (
        placed.groupBy("shingle")
        .agg(
            F.max(F.struct("centre", "class", "part")).alias("hub"), F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("size")
        )
        .where("low < high")
        .select("shingle", F.col("hub.part").alias("main"), "size")
    )
    apart = keep(placed.drop("centre").join(main, "shingle"))
    crowds = apart.where(F.col("size") >= CROWD).join(by_class.select("class", "sketch"), "class")

    def across(members: DataFrame, *conditions: Column) -> DataFrame:
        pairs = members.where("part != main").alias("x").join(members.alias("y"), F.col("x.shingle") == F.col("y.shingle"))
        for condition in (F.col("x.part") != F.col("y.part"), _in_reach("x", "y", percent), *conditions):
            pairs = pairs.where(condition)
        return pairs.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b"))

    pairs = across(apart.where(F.col("size") < CROWD)).unionByName(across(crowds, _may_be_alike("x", "y", percent))).distinct()
    links = first.unionByName(_verified(pairs, by_class, texts, width, percent))
    groups = connected_components(links)

    # Back to documents: the smallest id of each class, then of each component.
    linked = by_class.select("class", "least", "copies").join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class")
    )
    roots = linked.groupBy("component").agg(F.min("least").alias("component_id"), F.sum("copies").alias("size")).where("size > 1")
    found = linked.join(roots, "component").select("class", "component_id", F.lit(True).alias("grouped"))
    return (
        sets.select("doc_id", "n_shingles", "class")
        .join(found, "class", "left")
        .select("doc_id", "n_shingles", F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )
