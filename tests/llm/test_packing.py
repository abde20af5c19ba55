import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitesift.llm import packing
from sitesift.llm.cutting_stock import fill_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ENCODER, PLAIN = packing.byte_encoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
SCHEMA = "doc_id long, text string, length int"


@pytest.mark.parametrize("lengths", [[], [128], [1], [65] * 9, [60, 70, 50, 8, 128, 128, 3, 3, 3], list(range(1, 129)) * 20])
def test_plan_places_every_piece_once(lengths):
    plan = fill_sequences(dict(Counter(lengths)), 128)
    placed = Counter()
    for pattern, times in plan:
        assert sum(n * c for n, c in pattern.items()) <= 128
        placed.update({n: c * times for n, c in pattern.items()})
    assert placed == Counter(lengths)
    least = max(-(-sum(lengths) // 128), sum(n > 64 for n in lengths))
    assert sum(times for _, times in plan) <= least * 1.02 + 1


def test_packed_pieces_hold_all_tokens_without_gaps(spark):
    texts = ["a word or two", None, "", "the same text", "the same text", " ".join(f"w{i}" for i in range(3000)), "x" * 5000, "tab\t\n  end "]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(3, "the same text", 7), (None, "no id", 7)]
    got = packing.pack(packing.token_pieces(spark.createDataFrame(rows, SCHEMA), TOKENIZER, size=64), size=64).collect()

    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = Counter()
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 64):
            piece = ids[start : start + 64]
            want[doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    assert Counter((r.doc_id, r.start, r.length, zlib.crc32(r.ids), r.doc_tokens) for r in got) == want

    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


def test_empty_table(spark):
    assert packing.pack(packing.token_pieces(spark.createDataFrame([], SCHEMA), TOKENIZER)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aAbzéÉ漢字🙂 \n\t\x1c\xa0 ́'stre09٣-_<|>."), max_size=60))
def test_ids_match_the_tokenizer(text):
    for t in (text, text + "<|endoftext|>" + text):
        assert ENCODER.encode(t, allowed_special="all") == PLAIN.encode(t, add_special_tokens=False).ids


def test_long_words():
    for text in ("x" * 50_000, " " * 50_000 + "a", "word " * 20_000):
        assert ENCODER.encode(text, allowed_special="all") == PLAIN.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" " * 1_100_000 + "a", "a" + "\n" * 1_100_000 + "b<|endoftext|>", "\t" * 1_100_000])
def test_very_long_white_space(text):
    assert packing.token_ids(ENCODER, TOKENIZER, text).tolist() == PLAIN.encode(text, add_special_tokens=False).ids


def test_a_document_of_white_space_does_not_stop_the_others(spark):
    docs = spark.createDataFrame([(1, "a word"), (2, " " * 1_100_000 + "end")], "doc_id long, text string")
    assert {r.doc_id for r in packing.token_pieces(docs, TOKENIZER).select("doc_id").distinct().collect()} == {1, 2}
