"""Document quality by supervised subword embeddings.

A text is the average of learned vectors, one for each word, for each run of three to five characters
within a word (its ends marked by a space) and for each pair of neighbouring words, hashed into a fixed number of
rows. A pair is hashed by the difference of its words' hashes, so all words that are repeated share a
row and what is learned of one holds for the others. A softmax over that average gives the score.
Stochastic gradient descent in numpy fits the model on a bounded sample of labelled texts; scoring runs over
all texts in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17
#: At most so many labelled texts are fitted.
SAMPLE = 4000
_SLICE = 1 << 20


def _hashed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (h ^ (h >> np.uint32(13))) & np.uint32(BUCKETS - 1)


def grams(text: str | None) -> Iterator[np.ndarray]:
    """The rows of all words, character runs and word pairs of one text, in parts of about a million characters."""
    words = (text or "").split()
    start, room = 0, 0
    for end, word in enumerate(words, 1):
        room += len(word) + 1
        if room < _SLICE and end < len(words):
            continue
        codes = np.frombuffer(f" {' '.join(words[start:end])} ".encode("utf-32-le", "surrogatepass"), "<u4")
        start, room = end, 0
        space = codes == 32
        passed = np.cumsum(space)
        mixed = (codes + np.uint32(1)) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        run = mixed[:-1] * np.uint32(0x01000193) + mixed[1:]
        for n in (3, 4, 5):
            if len(codes) < n:
                break
            run = run[: len(codes) - n + 1] * np.uint32(0x01000193) + mixed[n - 1 :]
            within = passed[n - 2 : len(codes) - 1] == passed[: len(codes) - n + 1]
            yield _hashed(run[within])
        firsts = np.flatnonzero(space[:-1]) + 1
        hashes = _word_hashes(mixed, firsts)
        yield _hashed(hashes)
        yield _hashed((hashes[1:] - hashes[:-1]) * np.uint32(0x27D4EB2F))


def _word_hashes(mixed: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One hash for each word of a text that starts and ends with a space."""
    place = np.arange(1, len(mixed), dtype=np.uint32)
    lengths = np.diff(np.append(firsts, len(mixed)))
    place = place - np.repeat(firsts, lengths).astype(np.uint32)
    return np.add.reduceat(mixed[1:] * (2 * place + np.uint32(3)), firsts - 1) * np.uint32(0x85EBCA6B) + np.uint32(1)


@dataclass
class QualityModel:
    """What each row adds to the log-odds of good quality, averaged over a text, and the base log-odds.

    With two classes the softmax over averaged vectors equals a logistic function of averaged
    projections, so scoring needs one number for each row.
    """

    odds: np.ndarray
    base: float

    def score(self, text: str | None) -> float:
        total, count = 0.0, 0
        for rows in grams(text):
            total += float(self.odds[rows].sum(dtype=np.float64))
            count += len(rows)
        return float(1 / (1 + np.exp(-(self.base + total / max(count, 1)))))


def train(
    texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dims: int = 8, updates: int = 16_000, rate: float = 1.0
) -> QualityModel:
    """Fit row vectors and a softmax layer; a text is its distinct rows and their shares of the text.

    However many texts there are, ``updates`` steps are taken, each on one text.
    """
    rng = np.random.default_rng(1)
    vectors = rng.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    output, bias = np.zeros((2, dims), np.float32), np.zeros(2)
    done = 0
    while len(texts) and done < updates:
        for i in rng.permutation(len(texts))[: updates - done]:
            rows, shares = texts[i]
            now = rate * (1 - done / updates)
            done += 1
            mean = shares @ vectors[rows]
            z = output @ mean + bias
            p = np.exp(z - z.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            back = error @ output
            output -= (0.1 * now * np.outer(error, mean)).astype(np.float32)
            bias -= 0.01 * now * error
            # shares are tiny in long texts; their root keeps common and rare rows learning alike
            vectors[rows] -= np.outer(np.sqrt(shares) * now, back).astype(np.float32)
    return QualityModel(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct rows of each text and their shares of it."""
    for batch in batches:
        rows, shares = [], []
        for text in batch.column(2).to_pylist():
            counts = np.zeros(BUCKETS, np.int64)
            for part in grams(text):
                counts += np.bincount(part, minlength=BUCKETS)
            found = np.flatnonzero(counts)
            rows.append(found.astype("<i4").tobytes())
            shares.append((counts[found] / max(1, counts.sum())).astype("<f4").tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(rows, pa.binary()), pa.array(shares, pa.binary())], ["label", "key", "rows", "shares"]
        )


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One model from all texts of the task."""
    texts, labels = [], []
    for batch in batches:
        labels += batch.column("label").to_pylist()
        for rows, shares in zip(batch.column("rows").to_pylist(), batch.column("shares").to_pylist(), strict=True):
            texts.append((np.frombuffer(rows, "<i4"), np.frombuffer(shares, "<f4")))
    model = train(texts, np.array(labels, int))
    yield pa.RecordBatch.from_arrays([pa.array([model.odds.astype("<f4").tobytes()], pa.binary()), pa.array([model.base])], ["odds", "base"])


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label", sample: int = SAMPLE) -> QualityModel:
    """Train on at most ``sample`` rows of ``labelled``, chosen by a hash of the text.

    Labels are 1 for good and 0 for bad; rows with another or no label are left out. Without any row the
    model scores everything 0.5. Texts are counted where they lie; one task gets the counts of the sample and
    trains, and the driver gets the finished model.
    """
    text = F.col(text_col).cast("string")
    found = (
        labelled.select(F.col(label_col).cast("int").alias("label"), F.xxhash64(text).alias("key"), text.alias("text"))
        .where("label in (0, 1)")
        .mapInArrow(_counted, "label int, key long, rows binary, shares binary")
        .orderBy("key", "label")
        .limit(sample)
        .mapInArrow(_trained, "odds binary, base double")
        .collect()
    )
    if not found:
        return train([], np.empty(0, int))
    return QualityModel(np.frombuffer(found[0]["odds"], "<f4"), found[0]["base"])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``, from 0 to 1, to every row. A null or empty text gets the model's base score.

    A column of that name is replaced. No other column than the text is looked at.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype(float)

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))
