"""Counts of all filter orders against filters that are applied one after the other."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from headway.llm.filter_audit import audit_filters, judge_documents

SPACE = re.compile(r"[^ \t\n\v\f\r]+")


def made_up_documents(n: int = 120):
    """Documents (id, text, lang) of all kinds, with copies and odd rows."""
    draw = random.Random(5)
    rows = [(0, None, "en"), (1, "", None), (2, "", "en"), (3, "x" * 50_000 + " y" * 90, "de"), (4, "A#" * 200, None)]
    for i in range(5, n):
        size = draw.choice([60, 99, 100, 140])
        words = [f"w{draw.randrange(draw.choice([40, 5000]))}é" for _ in range(size)]
        if draw.random() < 0.3:
            words = [w.upper() * 3 for w in words]
        if draw.random() < 0.3:
            words[3] = "50%"
        rows.append((i, " ".join(words[:2]) + " " + "\t".join(words[2:]), draw.choice(["en", "de", "", None])))
        if draw.random() < 0.3:
            rows[-1] = (i, draw.choice(rows)[1], rows[-1][2])
    draw.shuffle(rows)
    return rows


def expected(rows, good, toxic):
    failing = {}
    for i, text, _ in rows:
        text = text or ""
        words = SPACE.findall(text)
        failing[i] = {name for name, fails in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search("[#$%&*|]", text),
            "E": any(j < i and (t or "") == text for j, t, _ in rows)}.items() if fails}
    parts = defaultdict(list)
    for i, _, lang in rows:
        parts[lang or ""].append(i)
    out, shapley = {}, defaultdict(int)
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = list(ids)
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failing[i]]
                left = [i for i in left if name not in failing[i]]
                fails = [i for i in ids if name in failing[i]]
                out[part, "".join(order), step] = (
                    len(left), len(gone), len(fails) - len(gone), sum(failing[i] == {name} for i in ids),
                    len(good.intersection(gone)), len(toxic.intersection(gone)))
                shapley[part, name] += len(gone)
    return {(part, order, step): (*row, shapley[part, order[step - 1]]) for (part, order, step), row in out.items()}


def test_all_orders_equal_filters_applied_in_turn(spark):
    rows = made_up_documents()
    good, toxic = {i for i, *_ in rows if i % 3 == 0}, {i for i, *_ in rows if i % 7 == 0}
    labels = [(i, int(i in good), int(i in toxic)) for i in good | toxic]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, lang string, digest int").repartition(4)
    judged = judge_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(judged, "ABCDE").collect()}
    assert got == expected(rows, good, toxic)


def test_repeated_and_missing_rows(spark):
    labels = spark.createDataFrame([(1, 0, None), (1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (2, "a", "en")],
                                 "doc_id long, text string, lang string")
    judged = judge_documents(docs, labels)
    assert sorted((r.id or 0, r.E, bool(r.good)) for r in judged.collect()) == [
        (0, False, False), (1, False, True), (1, False, True), (2, True, False)]
    first = audit_filters(judged, "EA").where("filter_order = 'EA' and step = 1").first()
    assert tuple(first)[3:] == (3, 1, 0, 0, 0, 0, 1)
    assert audit_filters(judge_documents(docs.limit(0), labels), "ABCDE").count() == 0
