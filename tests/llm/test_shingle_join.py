import random
import re

from sitesift.llm.components import connected_components
from sitesift.llm.shingle_join import near_duplicates


def brute_force(rows):
    """Components by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted(str((doc_id, len(sets[i]), least.get(find(i)))) for i, (doc_id, _) in enumerate(rows))


def test_components_equal_brute_force(spark):
    r = random.Random(4)

    def word():
        return f"w{r.randrange(4000)}"

    rows = []
    for size, copies, edits in ((60, 40, 3), (60, 40, 5), (9, 20, 1), (300, 12, 12), (30, 1, 0), (5, 4, 0)):
        base = [word() for _ in range(size)]
        for _ in range(copies):
            text = list(base)
            for _ in range(r.randint(0, edits)):
                at = r.randrange(len(text))
                text[at : at + r.randint(0, 1)] = [word()] if r.random() < 0.8 else []
            rows.append(" ".join(text))
    common = " ".join(word() for _ in range(12))  # a passage that many unrelated texts share
    rows += [common + " " + " ".join(word() for _ in range(r.randint(5, 40))) for _ in range(60)]
    rows += ["", None, " \t", "a b", "A  B", "a b c", "é É", "a b c d e", "a b c d e f", common, common.upper()]
    r.shuffle(rows)
    rows = [*enumerate(rows), (None, "alone without an id"), (None, common), (3, "another text under a known id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_shingles string")
    assert sorted(str(tuple(x)) for x in near_duplicates(docs).collect()) == brute_force(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_hubs_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 170)] + [(500, i) for i in range(501, 700)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 100 for i in range(100, 171)}, **{i: 500 for i in range(500, 700)}, 7: 7, 8: 8, 9: 8}
