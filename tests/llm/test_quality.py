import random

from pyspark.sql import functions as F

from sitesift.llm.quality import fit, score_quality


def sample(n, seed):
    """Made-up prose and junk."""
    r = random.Random(seed)
    words = ["river", "stone", "letter", "window", "garden", "music", "winter", "bridge"]
    for i in range(n):
        text = " ".join(r.choices(words, k=r.randint(5, 60)))
        kind = i % 4
        yield (i, text if kind else [text.upper() + "!!", " ".join(w + "$$" for w in text.split()), "spam " * 30][r.randrange(3)], int(kind > 0))


def test_held_out_accuracy(spark):
    train = spark.createDataFrame([*sample(400, 1), (0, None, 1), (1, "x", None), (2, "y", 7)], "doc_id long, text string, label int")
    test = spark.createDataFrame([*sample(400, 2)], "doc_id long, text string, label int")
    scored = score_quality(test, fit(train)).withColumn("right", ((F.col("score") >= 0.7) == (F.col("label") == 1)).cast("int"))
    assert scored.agg(F.avg("right")).first()[0] > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "a b " * 300_000, 9), (3, "z", 9)], "doc_id long, text string, score int")
    model = fit(docs.limit(0).select("text", F.lit(1).alias("label")))
    rows = score_quality(docs, model).collect()
    assert [r.score for r in rows] == [0.5] * 4
    assert score_quality(docs.limit(0), model).count() == 0
