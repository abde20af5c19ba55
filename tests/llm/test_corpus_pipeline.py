import os
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitesift.llm import queries


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns, number
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] == counts[4] > 0
    assert docs.where(F.length("text") != F.col("n_chars")).count() == 0


def test_repeated_rows_and_ids_in_near_duplicates(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text), (1, text), (2, text), (2, "something else entirely here now and then"), (None, text), (None, "no id"), (3, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted((str(r.doc_id), str(r.text)[:4]) for r in left) == [("1", "one "), ("2", "some"), ("3", "None"), ("None", "no i")]


def test_result_holds_the_training_sequences(spark):
    rows = [(1, "one text"), (1, "another text"), (None, "no id"), (None, "none here either"), (2, None), (3, " ".join(f"w{i}" for i in range(900)))]
    got = corpus_pipeline.packed(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    sequences = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == len(sequences[r.sequence_id]) and len(r.ids) == 4 * r.length
        sequences[r.sequence_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert max(map(len, sequences.values())) <= 1024
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    whole = Counter((r.doc_id, tokenizer.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist())) for r in got if r.length == r.doc_tokens)
    assert whole == Counter((i, t or "") for i, t in rows if i != 3)
    long = b"".join(r.ids for r in sorted(got, key=lambda r: r.start) if r.doc_id == 3)
    assert tokenizer.decode(np.frombuffer(long, "<u4")[:-1].tolist()) == rows[-1][1]
