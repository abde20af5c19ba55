import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitesift.llm import bpe

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ENCODER = bpe.FragmentEncoder(TOKENIZER)
PLAIN = Tokenizer.from_file(TOKENIZER)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aAbzZéÉßΣİ漢字🙂 \n\t\x1c ́'stre09٣-_<|>/w"), max_size=60))
def test_ids_and_text_match_the_tokenizer(text):
    want = PLAIN.encode(text, add_special_tokens=False).ids
    ids = ENCODER.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == want
    assert ENCODER.decode(ids) == PLAIN.decode(want, skip_special_tokens=False)


def test_special_tokens_and_long_words():
    for text in ["a<|endoftext|>b", "<|startoftext|>", "x" * 3000, "word " * 3000]:
        assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == PLAIN.encode(text, add_special_tokens=False).ids


def test_rows_are_kept_as_they_are(spark):
    rows = [(1, "Some Text", "x"), (1, "Some Text", "x"), (None, "it's", None), (2, None, "y"), (3, "", "z")]
    got = bpe.encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string, ids string"), TOKENIZER)
    assert got.columns == ["doc_id", "ids", "decoded"]
    assert sorted((str(r.doc_id), r.decoded) for r in got.collect()) == sorted(
        (str(i), PLAIN.decode(PLAIN.encode(t or "", add_special_tokens=False).ids, skip_special_tokens=False)) for i, t, _ in rows
    )
    assert bpe.encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
