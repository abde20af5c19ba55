import textwrap

from sitesift.llm.license_scan import TEMPLATES, pairs_of, scan_licenses, words_of


def test_found_notices_equal_brute_force(spark):
    changed = "Released under  the *MIT* License!"
    wrapped = "some code\n\n# This work is licensed under a Creative Commons\n# Attribution 4.0 International License.\n\nmore"
    texts = [t for _, t in TEMPLATES] + [changed, "The license of a driver", "under by the all rights", "All rights\r\nreserved", "Licensed under CC BY 3.0"]
    rows = [(i, f"before\n{t}\nafter", "x") for i, t in enumerate(texts)] + [(90, wrapped, "x"), (91, None, "x"), (92, "", "x"), (0, "again", "x")]
    got = {(r.doc_id, r.license): r.similarity for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()}
    want = {}
    for i, text in enumerate(texts[:-2] + [None, texts[-1]]):
        own = set(pairs_of(words_of(text or "")))
        alike = [(-2 * len(own & set(p)) / (len(own) + len(p)), name) for name, t in TEMPLATES if (p := pairs_of(words_of(t)))]
        if min(alike)[0] <= -0.8:
            want[i, min(alike)[1]] = -min(alike)[0]
    assert got.pop((90, "CC-BY-4.0")) == 1.0
    assert got == want and len(want) > len(TEMPLATES)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""


def licenses_in(spark, texts):
    found = [set() for _ in texts]
    for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[r.doc_id].add(r.license)
    return found


def test_common_notices(spark):
    # The names of the owners are made up for this test.
    wanted = [
        (GPL, {"GPL-3.0-or-later"}), (GPL.replace("version 3", "version 2"), {"GPL-2.0-or-later"}), (BSD, {"LicenseRef-BSD"}),
        ("This project is licensed under the MIT License.", {"MIT"}),
        ("Copyright 2024 Foo Inc. Licensed under the Apache License, Version 2.0.", {"Apache-2.0"}),
        ("© 2024 Foo, all rights reserved | Contact", {"LicenseRef-all-rights-reserved"}),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007", {"GPL-3.0-only"}),
        ("He drove on under a license that he had reserved.", set()),
    ]
    assert licenses_in(spark, [t for t, _ in wanted]) == [w for _, w in wanted]


def test_notices_in_comment_headers(spark):
    grant = next(t for _, t in TEMPLATES if t.startswith("Permission is hereby granted, free"))
    lines = ["The MIT License", "", "Copyright (c) 2024 Foo", "", *textwrap.wrap(grant, 70), "", *textwrap.wrap("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. " * 3, 70)]
    texts = ["\n".join(f"{mark} {line}".rstrip() for line in lines) + "\nimport os" for mark in ("#", " *", "//")]
    assert licenses_in(spark, texts) == [{"MIT"}] * 3
