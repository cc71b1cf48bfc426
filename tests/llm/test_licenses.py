"""Licence names, notices and tagged expressions."""

import re

import pytest

from headway.llm.licenses import NAMES, read_expression, scan_licenses


@pytest.mark.parametrize("expression, labels, verdict", [
    ("MIT", {"mit"}, True),
    ("GPL-2.0-only", {"gpl-2.0-only"}, False),
    ("MIT OR GPL-2.0 AND GPL-3.0", {"mit", "gpl-2.0", "gpl-3.0"}, True),
    ("(MIT OR GPL-2.0) AND GPL-3.0", {"mit", "gpl-2.0", "gpl-3.0"}, False),
    ("Apache-2.0 WITH LLVM-exception AND MIT", {"apache-2.0", "mit"}, True),
    ("MIT AND", {"mit"}, None), ("(MIT", {"mit"}, None), ("MIT)", {"mit"}, None), ("", set(), None), ("MIT GPL-2.0", {"mit", "gpl-2.0"}, None),
])
def test_expressions(expression, labels, verdict):
    assert read_expression(expression) == (labels, verdict)


def test_places_match_a_search_of_all_words(spark):
    texts = [None, "", "MIT License", "the MIT\n-License, mit license: Mit Licenses", "GNU Lesser General Public License and general-public license",
             "mit mit license license", "Ämit license mit license", "word " * 30_000 + "Apache License, Version 2.0."]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    for r in scan_licenses(docs).collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for name, label in NAMES.items() for i in range(len(words)) if words[i:i + len(name.split())] == name.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))


def test_notices_tags_and_mentions(spark):
    texts = ["Released under the MIT License.", "We like the MIT license", "# SPDX-License-Identifier: MIT OR GPL-2.0\ncode",
             "Licensed under CC BY-NC 4.0.", "This work is licensed under the GNU General Public License, version 3."]
    rows = {r.doc_id: (r.labels, r.score, r.permissive) for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows == {0: ("mit", 1.0, True), 1: ("mit", 0.5, True), 2: ("gpl-2.0,mit", 1.0, True), 3: ("cc-by-nc-4.0", 1.0, False), 4: ("gpl,gpl-3.0", 1.0, False)}


def test_tags_end_with_their_comment_and_empty_ones_change_nothing(spark):
    texts = ["<!-- SPDX-License-Identifier: MIT -->", "/* SPDX-License-Identifier: Apache-2.0*/ int x;", "SPDX-License-Identifier: MIT\nSPDX-License-Identifier:",
             "SPDX-License-Identifier: --", "SPDX-License-Identifier: mitigation-1.0",
             "Permission is hereby granted, free of charge, to any person obtaining a copy"]
    rows = {r.doc_id: (r.labels, r.score, r.permissive) for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert rows == {0: ("mit", 1.0, True), 1: ("apache-2.0", 1.0, True), 2: ("mit", 1.0, True), 3: ("", 0.0, None),
                    4: ("mitigation-1.0", 1.0, False), 5: ("mit", 0.5, True)}
