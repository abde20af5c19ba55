"""Byte-pair encoding by forced boundaries, and decoding.

Merges only ever make tokens of the vocabulary. Where two neighbouring bytes stand inside no token at
all, no merge can cross, so the text may be cut there and the fragments encoded on their own. White
space is such a boundary, and many words fall into several fragments. Fragments repeat far more often
than whole words or texts, so each is encoded once and its ids are put together from then on.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CODED = "doc_id long, ids binary, decoded string"
_REMEMBERED = 300_000


class FragmentEncoder:
    """Encodes and decodes like the tokenizer in a file, without its truncation, padding or added ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, models

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        model = stored["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.suffix = model.get("end_of_word_suffix") or ""
        # Inside a word the end-of-word mark must not be added, so inner fragments have their own model.
        self.last = models.BPE(model["vocab"], merges, end_of_word_suffix=self.suffix or None)
        self.inner = models.BPE(model["vocab"], merges)
        self.joined = {p for token in model["vocab"] for p in pairwise(token.removesuffix(self.suffix) if self.suffix else token)}
        self.normalizer, self.pre_tokenizer, self.decoder = (
            self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, self.tokenizer.decoder
        )
        self.special = [t["content"] for t in stored.get("added_tokens", [])]
        size = max(self.tokenizer.get_vocab().values()) + 1
        self.tokens = np.array([self.tokenizer.id_to_token(i) or "" for i in range(size)], object)
        self.fragments: dict[tuple[str, bool], bytes] = {}
        self.chunks: dict[bytes, bytes] = {}

    def _fragment(self, text: str, last: bool) -> bytes:
        found = self.fragments.get((text, last))
        if found is None:
            if len(self.fragments) > _REMEMBERED:
                self.fragments.clear()
            found = np.array([t.id for t in (self.last if last else self.inner).tokenize(text)], "<u4").tobytes()
            self.fragments[text, last] = found
        return found

    def _word(self, word: str) -> bytes:
        start, out = 0, b""
        for i, pair in enumerate(pairwise(word), 1):
            if pair not in self.joined:
                out += self._fragment(word[start:i], last=False)
                start = i
        return out + self._fragment(word[start:], last=True)

    def _chunk(self, chunk: bytes) -> bytes:
        """The ids of text without ASCII white space."""
        text = chunk.decode("utf-8")
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        return b"".join(self._word(w) for w, _ in self.pre_tokenizer.pre_tokenize_str(text))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        chunks, out = self.chunks, []
        for chunk in text.encode("utf-8").split():
            ids = chunks.get(chunk)
            if ids is None:
                if len(chunks) > _REMEMBERED:
                    chunks.clear()
                ids = chunks[chunk] = self._chunk(chunk)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        tokens = self.tokens[np.frombuffer(ids, "<u4")].tolist()
        return self.decoder.decode(tokens) if self.decoder else " ".join(tokens)


def _coded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    encoder = FragmentEncoder(path)
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            ids = [encoder.encode(t or "") for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(ids, pa.binary()), pa.array([encoder.decode(i) for i in ids], pa.string())],
                ["doc_id", "ids", "decoded"],
            )


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(doc_id, ids, decoded)`` for every row: its ids, and the text that they decode to.

    ``tokenizer_path`` names the file of a byte-level BPE tokenizer that drops white space, which every
    executor can read. ``ids`` are little-endian unsigned 32-bit integers. Null and empty texts have no
    ids and decode to an empty text. Repeated rows and ids are kept as they are; other columns are not
    read.
    """
    narrow = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return narrow.mapInArrow(lambda batches: _coded(batches, tokenizer_path), _CODED)
