"""The corpus pipeline over small made-up documents, with odd rows and extra columns."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline
from headway.llm.common import store

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "What do the harbour pilots of the northern isles carry on board in winter? A brass lamp with two green shutters"
WORDS = {"en": "the river runs under old bridge and people walk along with their dogs every morning while rain falls on green hills",
         "de": "der fluss läuft unter alten brücke und die leute gehen jeden morgen mit ihren hunden während regen auf hügel fällt"}


def _prose(lang: str, n: int, length: int = 400) -> str:
    return " ".join(random.Random(n).choices(WORDS[lang].split(), k=length))


@pytest.fixture(scope="module")
def rows():
    rows = [(i, _prose(lang, i), lang) for i, lang in enumerate(["en", "de"] * 8)]
    rows += [(100, rows[0][1], "en"), (101, rows[0][1] + " indeed", None),  # copies
             (200, f"{_prose('en', 90)}\n{ITEM}\n{_prose('en', 91)}", "en"), (201, ITEM, None),  # test items
             (300, None, "en"), (301, "", None), (302, "12 34 !", "de"),  # no letters
             (400, _prose("de", 92, 60_000), None), (None, _prose("en", 93), "en"), (401, _prose("en", 94), None)]
    rows += [(500 + i, f"Home | News | Contact\n{_prose('en', 200 + i)}", "en") for i in range(10)]  # a shared menu
    return [(i, t, lang, None if i == 3 else "web", len(t) if t else None) for i, t, lang in rows]


@pytest.fixture(scope="module")
def folder(spark, rows):
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _stages(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        after = store(stage(spark, docs, folder))
        yield name, docs, after
        docs = after


def test_each_stage_takes_out_what_it_should(spark, folder, rows):
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    removed = {}
    for name, before, after in _stages(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder):
        removed[name] = ids(before) - ids(after) if name != "packing" else set()
        if name == "language":
            told = {r.doc_id: r.lang for r in after.collect()}
            assert (told[101], told[400], told[401], told[1]) == ("en", "de", "en", "de")
        if name == "packing":
            assert ids(after) == ids(before)
            continue
        if name == "lines":
            texts = {r.doc_id: (r.text, r.n_chars) for r in after.collect()}
            assert texts[500] == (_prose("en", 200), len(_prose("en", 200))) and texts[0][0] == rows[0][1]
        assert after.columns == before.columns
    assert removed == {"language": {300, 301, 302}, "lines": set(), "near_duplicates": {100, 101}, "benchmark": {200, 201},
                       "packing": set()}


def test_repeated_rows_extra_columns_and_no_rows(spark, folder, rows):
    docs = spark.createDataFrame(rows + rows[:2], SCHEMA)
    names = ["score", "lang_pred", "n_lines", "n_dropped", "fingerprint", "component_id", "item_id", "piece", "length", "_id", "_key",
             "_common", "_clean", "_found", "node", "bucket", "count"]
    wide = docs.selectExpr("*", *[f"'{n}' as {n}" for n in names])
    for name, before, after in _stages(spark, wide, folder):
        if name != "packing":
            assert after.columns == wide.columns
            assert after.select(*names).distinct().collect() == [tuple(names)], name
    for _, _, after in _stages(spark, docs.limit(0), folder):
        assert after.count() == 0


def test_unlabelled_documents_with_letters_stay(spark, folder, rows):
    docs = spark.createDataFrame([(i, t, None, s, n) for i, t, _, s, n in rows], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {300, 301, 302}


def test_run_packs_all_that_is_kept(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    filled = {}
    for p in pieces:
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert {0, 1, 400, 500} <= {p.doc_id for p in pieces}
