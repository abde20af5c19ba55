"""How fast sites change, learned from repeated visits, and how likely each page has changed since its last one.

Changes of a site are taken to come at a constant rate r, so a page has changed after t days with probability
1 - exp(-r*t). The rate of a host is the one under which all its observed intervals are most likely: the root of

    sum over changed intervals of t / (exp(r*t) - 1)  =  sum of all unchanged intervals.

The left side falls and is convex in r. Newton's method started below the root therefore climbs to it without
overshooting, for all hosts in the same few passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitesift.functions.urls import netloc
from sitesift.session import materialize

DAY = 86_400_000_000
#: Every host gets one changed and one unchanged interval of so many days, so few visits give moderate rates.
PRIOR_DAYS = 10.0
#: The intervals of one host are dealt over so many groups.
LANES = 32


def visit_intervals(visits: DataFrame) -> DataFrame:
    """Successive visits of each url: host, days (above 0), changed.

    visits: visit_id (unique), url, fetched_at, digest of the body. Visits are put in order day by day, and each
    day's last one is handed on to the next day with visits: a url that is fetched all the time is never sorted whole.
    """
    time = F.unix_micros("fetched_at")
    seen = visits.select("url", "visit_id", F.struct(time.alias("time"), "digest").alias("visit"), F.floor(time / DAY).alias("day"))
    order = F.struct("visit.time", "visit_id")
    days = seen.groupBy("url", "day").agg(F.max_by("visit", order).alias("last"))
    handed = days.select("url", "day", F.lag("last").over(Window.partitionBy("url").orderBy("day")).alias("handed"))
    within = F.lag("visit").over(Window.partitionBy("url", "day").orderBy("visit.time", "visit_id"))
    pairs = seen.withColumn("within", within).join(handed, ["url", "day"]).withColumn("before", F.coalesce("within", "handed"))
    return pairs.filter("visit.time > before.time").select(
        netloc(F.col("url")).alias("host"), ((F.col("visit.time") - F.col("before.time")) / DAY).alias("days"),
        (F.col("visit.digest") != F.col("before.digest")).alias("changed"),
    )


def change_rates(hosts: DataFrame, intervals: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """host, changes_per_day for every row of ``hosts`` (host, unique). intervals: host, days, changed."""
    prior = hosts.select("host", F.lit(PRIOR_DAYS).alias("days"), F.explode(F.array(F.lit(True), F.lit(False))).alias("changed"))
    every = materialize(intervals.select("host", "days", "changed").unionByName(prior))
    changed = F.when(F.col("changed"), F.col("days"))
    # x / (exp(x) - 1) is at least 1 - x / 2, which bounds the root from below.
    sums = every.groupBy("host").agg(
        F.count(changed).alias("n"), F.sum(changed).alias("changed_days"), F.sum(F.when(~F.col("changed"), F.col("days"))).alias("same_days")
    )
    rates = materialize(sums.select("host", "same_days", (F.col("n") / (F.col("same_days") + F.col("changed_days") / 2)).alias("rate")))
    spans = materialize(every.filter("changed").select("host", "days", F.pmod(F.xxhash64("days", F.monotonically_increasing_id()), F.lit(LANES)).alias("lane")))
    x = F.col("rate") * F.col("days")
    while True:
        dealt = rates.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LANES - 1).cast("long"))))
        sides = spans.join(dealt, ["host", "lane"]).groupBy("host", "same_days", "rate").agg(
            F.sum(F.col("days") / F.expm1(x)).alias("left"), F.sum(F.col("days") * F.col("days") / (F.expm1(x) * -F.expm1(-x))).alias("slope")
        )
        step = (F.col("left") - F.col("same_days")) / F.col("slope")
        moved = materialize(sides.select("host", "same_days", (F.col("rate") + step).alias("rate"), F.abs(step / F.col("rate")).alias("moved")))
        rates = moved.drop("moved")
        if (moved.agg(F.max("moved")).first()[0] or 0) <= tolerance:
            return rates.select("host", F.col("rate").alias("changes_per_day"))


def recrawl_plan(visits: DataFrame) -> DataFrame:
    """url, host, last_fetched_at, changes_per_day, stale for every visited url.

    ``stale`` is the probability that the page has changed between its last visit and the newest visit of any page.
    """
    newest = visits.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    pages = materialize(visits.groupBy("url").agg(F.max("fetched_at").alias("last_fetched_at")).withColumn("host", netloc(F.col("url"))))
    rates = change_rates(pages.select("host").distinct(), visit_intervals(visits))
    age = (F.lit(newest).cast("long") - F.unix_micros("last_fetched_at")) / DAY
    return pages.join(rates, "host").select("url", "host", "last_fetched_at", "changes_per_day", (-F.expm1(-F.col("changes_per_day") * age)).alias("stale"))
