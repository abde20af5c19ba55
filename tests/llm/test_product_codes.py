"""Vector codes against a plain version of the same rounds."""

import numpy as np

from sitesift.llm.product_codes import SIBLINGS, compress, learn_codebooks, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors, parts, entries, rounds):
    """vectors: {id: components}. Returns codebooks and, for each id, its entries and error."""
    whole = {i: [int(np.floor(4096 * float(np.float32(x)))) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[c[p] for c in list(cut.values())[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for c in cut.values():
                members[nearest(c[p], books[p])[1]].append(c[p])
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else e for m, e in zip(members, books[p])]
    found = {i: [nearest(c[p], books[p]) for p in range(parts)] for i, c in cut.items()}
    return books, {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


def test_codes_equal_the_plain_version(spark):
    rng = np.random.default_rng(5)
    vectors = {int(i): rng.normal(0, 0.3, 8).astype("f4").tolist() for i in rng.permutation(300)}
    vectors |= {i: vectors[7] for i in range(400, 500)}  # one vector in many rows
    vectors |= {500 + i: np.round(rng.normal(0, 1, 8)).tolist() for i in range(60)}  # shared prefixes and ties
    odd = [(900, None, 1, None), (901, [0.1] * 7 + [None], 1, None), (902, [float("nan")] * 8, 1, None),
           (903, [float("inf")] * 8, 1, None), (904, [], 1, None), (905, [0.5] * 4, 1, None)]
    df = spark.createDataFrame([(i, v, None, "old") for i, v in vectors.items()] + odd, SCHEMA).repartition(5)
    learned = learn_codebooks(df, parts=4, entries=6, rounds=3)
    books, want = plain_codes(vectors, 4, 6, 3)
    assert learned.numbers() == [x for book in books for entry in book for x in entry]
    got = compress(df, learned)
    assert got.columns == ["vec_id", "embedding", "label", "code", "error"]
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got.collect()} == want


def test_large_components_stay_exact(spark):
    vectors = {1: [1e9, 0.0], 2: [-1e9, 0.5], 3: [1e9 + 64, 0.5]}
    df = spark.createDataFrame([(i, v, None, None) for i, v in vectors.items()], SCHEMA)
    learned = learn_codebooks(df, parts=2, entries=2, rounds=2)
    books, want = plain_codes(vectors, 2, 2, 2)
    assert learned.numbers() == [x for book in books for entry in book for x in entry]
    assert {r["vec_id"]: (r["code"], r["error"]) for r in compress(df, learned).collect()} == want


def test_empty_table(spark):
    assert learn_codebooks(spark.createDataFrame([], SCHEMA)) is None


def test_walk_with_more_siblings_than_are_held_at_once():
    rng = np.random.default_rng(1)
    parts = np.unique(rng.integers(-3000, 3000, (3 * SIBLINGS, 3)), axis=0)
    book = rng.integers(-3000, 3000, (5, 3))
    entries, distances = nearest_entries(parts, book)
    every = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
    assert (entries == every.argmin(axis=1)).all() and (distances == every.min(axis=1)).all()
