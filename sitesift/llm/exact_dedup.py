"""Exact duplicates of a new batch, within itself and against an immutable snapshot.

The snapshot's digests are kept in static binary fuse filters, one for each hashed bucket. Digests of
the new batch are grouped first, so a text that was sent a million times is one row, and then screened:
most new texts are in no filter and never meet the snapshot. The others join the exact digests, and the
texts behind equal digests are compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesift.llm import fuse_filter
from sitesift.llm.storage import keep

#: Digests in a bucket, on average; a bucket's filter is built and used in one task.
_BUCKET = 50_000


def normalised(text: Column) -> Column:
    """Runs of ASCII white space as one space; null as an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def snapshot_filters(digests: DataFrame) -> DataFrame:
    """Build the filters ``(bucket, seed, segment, fingerprints)`` of distinct ``(bucket, key)`` rows."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(group["key"].to_numpy(np.int64))
        return pd.DataFrame([(group["bucket"].iloc[0], *fuse_filter.build(keys))], columns=["bucket", "seed", "segment", "fingerprints"])

    return digests.select("bucket", "key").groupBy("bucket").applyInPandas(build, "bucket long, seed long, segment long, fingerprints binary")


def screen(digests: DataFrame, filters: DataFrame) -> DataFrame:
    """The rows ``(bucket, key, sha)`` of ``digests`` that a filter may hold."""

    def check(group: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or group.empty:
            return group.iloc[:0]
        f = stored.iloc[0]
        return group[fuse_filter.contains(group["key"].to_numpy(np.int64), f["seed"], f["segment"], f["fingerprints"])]

    rows = digests.select("bucket", "key", "sha")
    return rows.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(check, "bucket long, key long, sha string")


def exact_duplicates(snapshot: DataFrame, incoming: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of both tables.

    Texts are equal when their ``normalised`` forms are. A group that the snapshot knows keeps the
    snapshot's row, any other group its own; of several rows the smallest id stays, and exactly one row
    of a group is kept even if ids repeat or are null (a null id loses to any other). Null counts as an
    empty text. Empty tables are fine on either side; other columns are not read.
    """
    texts = [
        t.select(F.col(id_col).cast("long").alias("doc_id"), normalised(F.col(text_col).cast("string")).alias("text"), F.lit(new).alias("new"))
        for t, new in ((snapshot, False), (incoming, True))
    ]
    both = texts[0].unionByName(texts[1])
    sha = F.sha2(F.col("text").cast("binary"), 256)
    rows = keep(both.select("new", sha.alias("sha"), "doc_id").groupBy("new", "sha", "doc_id").agg(F.count("*").alias("times")))
    buckets = 1 + rows.count() // _BUCKET
    groups = (
        rows.groupBy("new", "sha").agg(F.min("doc_id").alias("first"), F.sum("times").alias("size"))
        .withColumn("key", F.xxhash64("sha")).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    )
    stored, fresh = groups.where("not new"), groups.where("new")

    # The filters pass few strangers on; the exact digests settle those, the texts the rest.
    maybe = screen(fresh, snapshot_filters(stored)).select("sha")
    known = maybe.join(stored.select("sha", F.col("first").alias("stored_first"), F.col("size").alias("stored_size")), "sha")
    known = keep(known)
    same = (
        both.withColumn("sha", sha).join(known.select("sha"), "sha", "left_semi")
        .groupBy("sha").agg((F.min("text") == F.max("text")).alias("same")).where("same").select("sha")
    )
    known = known.join(same, "sha")

    # Each side's groups with the row that stays and the number of rows on both sides.
    fresh_known = fresh.join(known, "sha", "left").select(
        "new", "sha", F.coalesce("stored_first", "first").alias("keep_id"), (F.col("size") + F.coalesce("stored_size", F.lit(0))).alias("group_size"),
        F.col("stored_size").isNull().alias("keeps"),
    )
    added = fresh.select("sha", F.col("size").alias("added")).join(known.select("sha"), "sha", "left_semi")
    stored_all = stored.join(added, "sha", "left").select(
        "new", "sha", F.col("first").alias("keep_id"), (F.col("size") + F.coalesce("added", F.lit(0))).alias("group_size"), F.lit(True).alias("keeps")
    )
    return (
        rows.join(stored_all.unionByName(fresh_known), ["new", "sha"])
        .select("*", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
        .select(
            "doc_id", "keep_id", "group_size",
            (F.col("keeps") & F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            F.col("sha").alias("text_sha256"),
        )
    )
