"""License scan: licence names, notices and identifier tags in documents.

One Aho-Corasick automaton finds all phrases in a single pass over a text's words.
Expressions behind identifier tags are read with operator precedence.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.words import plain_words

#: Licence names and their labels.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: More exact names, and the sentences that licence texts begin with, with SPDX identifiers in lower case as labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "boost software license": "bsl-1.0",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "python software foundation license": "psf",
    "zlib license": "zlib",
    "creative commons attribution 4 0 international": "cc-by-4.0",
    "creative commons attribution sharealike 4 0 international": "cc-by-sa-4.0",
    "creative commons attribution noncommercial 4 0 international": "cc-by-nc-4.0",
    "apache license version 2 0": "apache-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by nd 4 0": "cc-by-nd-4.0",
    "cc by nc sa 4 0": "cc-by-nc-sa-4.0",
    "cc by nc nd 4 0": "cc-by-nc-nd-4.0",
    "cc0 1 0": "cc0-1.0",
}
#: Words that grant a licence; a name soon after them is a notice, not a mention.
GRANTS = ("licensed under", "released under", "distributed under", "available under", "under the terms of")
TAG = "spdx license identifier"
_TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.I)
#: A tagged expression ends with its comment.
_COMMENT_END = re.compile(r"\*/|--+>|\*\)|#}|%>")
#: Licences that allow any use if notices are kept, in any version or variant, but for Creative Commons those that ask for no more.
PERMISSIVE = re.compile(r"(mit|apache|bsd|0bsd|isc|cc0|zlib|unlicense|bsl|psf|python|postgresql|ncsa|x11|curl|libpng|wtfpl|upl|afl|ms-pl)(-.*)?"
                        r"|cc-by-[0-9].*")
GRANT_REACH = 8
_RANK = {"or": 1, "and": 2, "with": 3}


def permissive(label: str) -> bool:
    return PERMISSIVE.fullmatch(label) is not None


def read_expression(expression: str) -> tuple[set[str], bool | None]:
    """The licences of an expression such as ``(MIT OR GPL-2.0) AND Zlib``, and whether permissive terms suffice.

    ``with`` binds an exception to its licence and leaves its terms as they are; ``and`` asks for both sides, ``or`` for
    either. Operands and operators are kept on two stacks. An incomplete expression gives its
    licences and no verdict.
    """
    operands: list[bool] = []
    operators: list[str] = []
    labels: set[str] = set()

    def reduce() -> None:
        operator, right, left = operators.pop(), operands.pop(), operands.pop()
        operands.append({"or": left or right, "and": left and right, "with": left}[operator])

    try:
        for token in re.findall(r"[()]|[a-z0-9][a-z0-9.+-]*", expression.lower()):
            if token == "(":
                operators.append(token)
            elif token == ")":
                while operators[-1] != "(":
                    reduce()
                operators.pop()
            elif token in _RANK:
                while operators and _RANK.get(operators[-1], 0) >= _RANK[token]:
                    reduce()
                operators.append(token)
            else:
                if not operators or operators[-1] != "with":
                    labels.add(token)
                operands.append(permissive(token))
        while operators:
            reduce()
        return labels, operands[0] if len(operands) == 1 else None
    except (IndexError, KeyError):
        return labels, None


def _automaton() -> ahocorasick.Automaton:
    phrases = ahocorasick.Automaton()
    for kind, table in (("name", NAMES), ("notice", NOTICES), ("grant", dict.fromkeys(GRANTS, "")), ("tag", {TAG: ""})):
        for phrase, label in table.items():
            phrases.add_word(f" {phrase} ", (kind, label, len(phrase)))
    phrases.make_automaton()
    return phrases


def scan_text(text: str | None, phrases: ahocorasick.Automaton) -> tuple:
    """The columns that :func:`scan_licenses` adds, for one text."""
    words = plain_words(text)
    line = f" {b' '.join(words).decode('latin-1')} "
    places, labels, base, named, granted, tagged = [], set(), set(), [], [], False
    for end, (kind, label, size) in phrases.iter(line):
        start = end - size
        if kind == "name":
            places.append(start)
            base.add(label)
        if kind in ("name", "notice"):
            labels.add(label)
            named.append(start)
        elif kind == "grant":
            granted.append(start)
        tagged |= kind == "tag"
    verdicts = [permissive(label) for label in labels]
    if tagged:
        read = [read_expression(_COMMENT_END.split(expression)[0]) for expression in _TAGGED.findall(text)]
        labels.update(*[found for found, _ in read])
        verdicts += [bool(verdict) for found, verdict in read if found]
        tagged = any(found for found, _ in read)
    named.sort()
    after = [(g, bisect_left(named, g)) for g in granted]  # the first name behind a grant is the nearest
    notice = any(at < len(named) and line.count(" ", g, named[at]) <= GRANT_REACH for g, at in after)
    score = 1.0 if labels and (notice or tagged) else 0.5 if labels else 0.0
    first, last = (line.count(" ", 0, at) - 1 for at in (min(places), max(places))) if places else (None, None)
    return (len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score,
            all(verdicts) if verdicts else None)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What licences each document names or is put under.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: places of the names in NAMES, counted in words
    from 0; ``base_labels`` and ``labels``: their labels, and these with notices and tagged expressions;
    ``score``: 1 for a notice or tag, 0.5 for a mere mention, 0 without either; ``permissive``: whether
    every licence found allows any use, null if none is found. A null text has no words. Repeated rows are
    scanned each time.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "permissive"]

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                  "score double, permissive boolean")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        phrases = _automaton()
        for texts in batches:
            frame = pd.DataFrame([scan_text(t, phrases) for t in texts], columns=names)
            yield frame.astype({"first_word": "Int64", "last_word": "Int64", "permissive": "boolean"})

    return docs.select(id_col, scan(text_col).alias("_scan")).select(id_col, "_scan.*")
