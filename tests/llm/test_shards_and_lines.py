"""Sharding by key and removal of common lines."""

import re
from collections import Counter, defaultdict

from headway.llm.lines import drop_common_lines
from headway.llm.shards import shard_records


def test_a_new_shard_takes_records_only_into_itself(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "'x' as shard", "id as other")
    rows = shard_records(docs, "doc_id", [1.0, 1.0, 2.0]).collect()
    again = {r.doc_id: r.shard for r in shard_records(docs, "doc_id", [1.0, 1.0, 2.0, 1.0]).collect()}
    assert len(rows) == 3000 and all(r.grown_shard in (r.shard, 3) for r in rows)
    assert {r.doc_id: r.grown_shard for r in rows} == again
    share = Counter(r.shard for r in rows)
    assert abs(share[2] - 1500) < 150 and abs(share[0] - 750) < 120
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_missing_and_no_records(spark):
    docs = spark.createDataFrame([(None,), (None,), (7,), (7,)], "doc_id long")
    rows = shard_records(docs, "doc_id", [1.0] * 4).collect()
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1 and len({(r.shard, r.slot) for r in rows}) == 4
    assert shard_records(docs.limit(0), "doc_id", [1.0]).count() == 0


def test_common_lines_go_everywhere_and_others_stay(spark):
    texts = ["Menu\nown %d\n\n  MENU\t\nÄ" % i for i in range(4)] + ["menu", None, "", "ä\nend", "\x0bmenu \r\nlast" + "x" * 100_000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_lines int").repartition(3)

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    found = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} - {""})
    rows = {r.doc_id: r for r in drop_common_lines(docs, min_documents=4).collect()}
    for i, t in enumerate(texts):
        all_lines = (t or "").split("\n")
        kept = [x for x in all_lines if found[key(x)] < 4]
        assert (rows[i].text, rows[i].n_lines, rows[i].n_dropped) == ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))


def test_repeated_rows_count_as_documents(spark):
    docs = spark.createDataFrame([(None, "a\nb")] * 2 + [(1, "a")], "doc_id long, text string")
    assert sorted(r.text for r in drop_common_lines(docs, min_documents=3).collect()) == ["", "b", "b"]
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_columns_named_like_helpers_stay(spark):
    names = ["_part", "_start", "_n", "_id", "_key", "_common", "_clean", "count", "n_lines"]
    docs = spark.createDataFrame([(i, "Menu\nown") for i in range(3)], "doc_id long, text string").selectExpr(
        "*", *[f"'{n}' as {n}" for n in names])
    for made in (shard_records(docs, "doc_id", [1.0, 1.0]), drop_common_lines(docs, min_documents=2, counts=None)):
        assert [tuple(r) for r in made.select(*names).distinct().collect()] == [tuple(names)]
