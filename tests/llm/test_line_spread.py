from sitesift.llm.line_spread import remove_spread_lines


def test_only_widely_spread_lines_go(spark):
    rows = [(i, f"own {i}\nshared by all\n  shared by all \nend", f"s{i % 12}", i) for i in range(30)]
    rows += [(100 + i, "same site\nkeep", "one", 1) for i in range(40)]
    rows += [(200 + i, "nine sites", f"s{i}", 1) for i in range(9)] + [(300 + i, "ten sites", f"s{i}", 1) for i in range(10)]
    rows += [(400, None, "s1", 1), (401, "", "s1", 1), (None, "shared by all\nlast", None, 1), (402, "ten sites\n\n x", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, gone int")
    got = remove_spread_lines(docs, count_col="removed")
    assert got.columns == [*docs.columns, "removed"]
    text = {r.doc_id: r.text for r in got.collect()}
    assert len(text) == len(rows)
    assert text[0] == "own 0\nshared by all\n  shared by all \nend"  # the first holder keeps its lines
    assert all(text[i] == f"own {i}" for i in range(1, 30))
    assert text[139] == "same site\nkeep" and text[208] == "nine sites"
    assert [text[300], text[301], text[309]] == ["ten sites", "", ""]
    assert (text[400], text[401], text[None], text[402]) == (None, "", "last", "\n x")
    assert remove_spread_lines(docs.limit(0)).count() == 0


def test_counts_near_the_threshold_are_exact(spark):
    rows = [(s * 100 + n, f"line on {n} sites", f"site {s}") for n in range(30, 60) for s in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cut = remove_spread_lines(docs, min_sites=45).where("removed_lines > 0").select("text", "doc_id").collect()
    assert {r.doc_id % 100 for r in cut} == set(range(45, 60))


def test_long_lines_need_fewer_sites(spark):
    passage = "a passage of some length that was pasted from one site to the next on {} sites"
    rows = [(n * 10 + s, f"{passage.format(n)}\nshort on {n}", f"site {s}") for n in (3, 4, 7) for s in range(n)]
    rows += [(100 + i, passage.format("no other"), "one site") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cut = remove_spread_lines(docs).where("removed_lines > 0").collect()
    assert {r.doc_id: r.text for r in cut} == {n * 10 + s: f"short on {n}" for n in (4, 7) for s in range(1, n)}
