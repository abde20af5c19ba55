"""Remove boilerplate lines: those that stand on many different sites.

A sketch of the distinct sites (HyperLogLog) is kept for every line; sketches merge in partial
aggregates, so a line on a third of all pages is no burden to any task. Long lines hardly repeat by chance,
so fewer sites are enough for them. Sketches are estimates. Lines
whose estimate lies near the threshold are counted exactly before anything is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesift.llm.storage import keep

#: 2^10 registers: a standard error of about 3 %.
_LOG_REGISTERS = 10
#: Estimates within so much of the threshold are settled by exact counts: over six standard errors.
_NEAR = 0.2
#: Lines of so many characters are long.
_LONG = 50


def _lines(text: Column) -> Column:
    return F.split(text, "\\n")


def spread_lines(docs: DataFrame, min_sites: int, long_min_sites: int) -> DataFrame:
    """Return ``(line, first)`` for the lines, by hash, of ``min_sites`` sites or more, and the first document.

    For long lines ``long_min_sites`` are enough, if that is less.

    ``docs`` has the columns ``id``, ``site`` and ``text``. Lines are compared without spaces at the ends;
    empty ones never count. Rows without a site count for no site.
    """
    rows = docs.select("id", "site", F.explode(_lines("text")).alias("text")).select("id", "site", F.trim("text").alias("text"))
    rows = rows.where("text != ''").select(
        F.xxhash64("text").alias("line"), "id", "site",
        F.when(F.length("text") >= _LONG, min(min_sites, long_min_sites)).otherwise(min_sites).alias("least"),
    )
    sketched = keep(
        rows.groupBy("line")
        .agg(
            F.hll_sketch_agg("site", F.lit(_LOG_REGISTERS)).alias("sites"),
            F.min("id").alias("first"), F.count("*").alias("uses"), F.max("least").alias("least"),
        )
        .where(F.col("uses") >= F.col("least"))
        .select("line", "first", "least", F.hll_sketch_estimate("sites").alias("sites"))
        .where(F.col("sites") >= F.col("least") * (1 - _NEAR))
    )
    near = F.col("sites") <= F.col("least") * (1 + _NEAR)
    exact = (
        rows.select("line", "site").join(sketched.where(near).select("line", "first", "least"), "line").distinct()
        .groupBy("line", "first", "least").agg(F.count("site").alias("sites")).where(F.col("sites") >= F.col("least"))
    )
    return sketched.where(~near).select("line", "first").unionByName(exact.select("line", "first"))


def remove_spread_lines(
    docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
    count_col: str | None = "removed_lines", long_min_sites: int = 4,
) -> DataFrame:
    """Return ``docs`` without the lines that stand on ``min_sites`` sites or more, long ones on ``long_min_sites``.

    The document with the smallest id that holds such a line keeps it, so no content is lost. Every row
    stays, if need be with an empty text; a null text stays null. Rows that repeat an id are treated alike.
    A row without an id keeps a line only if all rows that hold it have none. ``count_col`` gets the number
    of removed lines and replaces a column of that name; all other columns are kept.
    """
    kept = [c for c in docs.columns if c != count_col]
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept if c != text_col]).alias("row"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.col(site_col).cast("string").alias("site"), F.col(text_col).cast("string").alias("text"),
    )
    spread = spread_lines(packed, min_sites, long_min_sites)

    # Which lines go from which documents: narrow rows only.
    places = packed.select("id", F.xxhash64("text").alias("version"), F.posexplode(_lines("text")).alias("place", "line"))
    places = places.select("id", "version", "place", F.xxhash64(F.trim("line")).alias("line"))
    gone = (
        places.join(spread, "line").where(F.col("id") != F.col("first"))
        .groupBy("id", "version").agg(F.collect_set("place").alias("gone"))
    )
    done = packed.withColumn("version", F.xxhash64("text")).join(gone, ["id", "version"], "left")

    # The lines are bound once, not split again for each place.
    def left_over(lines: Column) -> Column:
        places_left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
        return F.array_join(F.transform(places_left, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.transform(F.array(_lines("text")), left_over)[0])
    columns = [text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in kept]
    removed = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))
    return done.select(*columns, *([removed.alias(count_col)] if count_col else []))
