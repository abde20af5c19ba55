"""Find licence notices in documents by their likeness to templates.

Lines, paragraphs and sentences are reduced to lower-case words and compared with templates by the Dice
coefficient of their sets of word pairs. Two sets can only be alike enough if their sizes are, so each
template is looked up by the sizes it allows; and a text is looked at only if it holds a word pair that
a match cannot do without.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Common notices by SPDX identifier, a sentence or title each. A licence can have several; its whole text
#: is found by a sentence or title of its own. The BSD licences share their first sentence.
TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 3 as published by the Free Software Foundation."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("GPL-3.0-only", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0-only", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0-only", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0-only", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("Apache-2.0", "Licensed under the Apache 2.0 License."),
    ("MIT", "Distributed under the MIT License."),
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License."),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License."),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-ND-4.0", "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NoDerivatives 4.0 International Public License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International Public License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International Public License."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]


#: Lines without letters or digits part paragraphs, also in the comments of source files.
_PARAGRAPH = r"\n[^\p{L}\p{N}]*\n"
#: Sentences end before a capital letter, which may follow the comment mark of its line, and at the bars of page footers.
_SENTENCE = _PARAGRAPH + r"|(?<=[.!?:;])\s++(?=[^\p{L}\p{N}]{0,8}\p{Lu})|(?<=\s)[|·•](?=\s)"


def words_of(text: str) -> list[str]:
    return re.sub("[^a-z0-9]+", " ", text.lower()).split()


def pairs_of(words: list[str]) -> list[str]:
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def _word_pairs(text: Column) -> Column:
    """The distinct word pairs of a text. The words are bound once, not split again for each pair."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")
    pairs = F.transform(
        F.array(words), lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b))
    )[0]
    # the last word has no partner
    return F.array_distinct(F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def _telling_pairs(templates: list[tuple[str, str]], least: float) -> str:
    """A pattern for word pairs of which every text that is like a template holds at least one.

    A match shares at least least/(2 - least) of the template's pairs, so any choice of more pairs than it
    may lack has a shared one. The pairs with the longest words are chosen, as they are the rarest.
    """
    found = set()
    for _, text in templates:
        pairs = sorted(pairs_of(words_of(text)), key=lambda p: (-len(p), p))
        lacking = len(pairs) - math.ceil(len(pairs) * least / (2 - least) - 1e-9)
        found |= {p.replace(" ", "[^a-z0-9]+") for p in pairs[: lacking + 1]}
    return f"(?<![a-z0-9])(?:{'|'.join(sorted(found)) or '(?!)'})(?![a-z0-9])"


def _openings(templates: list[tuple[str, str]]) -> str:
    """A pattern for the places where the first three words of a template stand on one line."""
    found = {"[^a-z0-9\\n]+".join(words_of(text)[:3]) for _, text in templates} - {""}
    return f"(?i)(?<=[^a-z0-9])(?=(?:{'|'.join(sorted(found)) or '(?!)'})(?![a-z0-9]))"


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``(doc_id, license, similarity, notice)``, a row for each document and licence found in it.

    A notice is a line, a paragraph of several lines, a sentence, or what is left of one of them from the first
    words of a template on, whose Dice coefficient with some template is ``least`` or more; it gets the most similar template, and of equals the first by identifier. Of a
    document's notices for one licence the most similar is returned. Null and empty texts have none. Rows
    that repeat an id are treated as one document; other columns are not read.
    """
    templates = TEMPLATES if templates is None else templates
    spark = docs.sparkSession
    # Each template stands under every size that a set like it can have.
    sized = []
    for license_id, text in templates:
        pairs = pairs_of(words_of(text))
        low, high = math.ceil(len(pairs) * least / (2 - least) - 1e-9), math.floor(len(pairs) * (2 - least) / least + 1e-9)
        sized += [(size, license_id, pairs) for size in range(max(1, low), high + 1)]
    known = spark.createDataFrame(sized, "size int, license string, known array<string>")

    telling = _telling_pairs(templates, least)
    likely = docs.where(F.lower(F.col(text_col).cast("string")).rlike(telling)).select(
        F.col(id_col).cast("long").alias("doc_id"), F.regexp_replace(text_col, "\\r\\n?", "\n").alias("text")
    )
    paragraphs = F.filter(F.split("text", _PARAGRAPH), lambda p: F.trim(p).contains("\n"))
    notices = (
        likely.select("doc_id", F.explode(F.concat(F.split("text", "\\n"), paragraphs, F.split("text", _SENTENCE))).alias("notice"))
        .where(F.lower("notice").rlike(telling))
        .select("doc_id", F.explode(F.concat(F.array("notice"), F.split("notice", _openings(templates)))).alias("notice"))
        .where(F.lower("notice").rlike(telling))
        .select("doc_id", F.trim("notice").alias("notice"))
        .distinct()
        .withColumn("pairs", _word_pairs(F.col("notice")))
        .withColumn("size", F.size("pairs"))
    )
    shared = F.size(F.array_intersect("pairs", "known"))
    alike = notices.join(F.broadcast(known), "size").withColumn("similarity", 2 * shared / (F.col("size") + F.size("known")))
    template = Window.partitionBy("doc_id", "notice").orderBy(F.desc("similarity"), "license")
    clearest = Window.partitionBy("doc_id", "license").orderBy(F.desc("similarity"), "notice")
    return (
        alike.where(F.col("similarity") >= least)
        .withColumn("n", F.row_number().over(template)).where("n = 1")
        .withColumn("n", F.row_number().over(clearest)).where("n = 1")
        .select("doc_id", "license", "similarity", "notice")
    )
