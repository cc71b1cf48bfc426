"""Test items planted in made-up documents."""

import math
import random
from collections import Counter

from headway.llm.decontaminate import drop_contaminated, find_benchmark_items, split_item


def made_up_words(draw, n):
    return ["".join(draw.choice(("ba", "lo", "ri", "ne", "to", "su")) for _ in range(draw.randint(1, 5))) for _ in range(n)]


def test_planted_items_are_found_and_clean_documents_kept(spark):
    draw = random.Random(8)
    items = [" ".join(made_up_words(draw, draw.randint(20, 60))) + "?\n" + " ".join(made_up_words(draw, 6)) for _ in range(60)]
    texts, planted = [None, "", "ba"], set()
    for i in range(90):
        before, after = (made_up_words(draw, draw.randint(0, 300)) for _ in range(2))
        item = items[i % 60]
        if i % 3 == 0:
            planted.add((len(texts), i % 60))
            words = item.upper().split() if i % 2 else item.split()
            if i % 9 == 0:
                words[3] = "other"
            texts.append(" ".join(before + words + after))
        else:
            texts.append(" ".join(before + item.split()[:len(item.split()) // 2] + after))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, item_id long").repartition(3)
    tests = spark.createDataFrame([*enumerate(items), (98, None), (99, "")], "item_id long, text string")
    found = {tuple(r) for r in find_benchmark_items(docs, tests).collect()}
    assert {r[:2] for r in found} == planted
    for items_at_once in (7, 25):
        assert {tuple(r) for r in find_benchmark_items(docs, tests, items_at_once=items_at_once).collect()} == found
    assert drop_contaminated(docs, tests).count() == len(texts) - len({d for d, _ in planted})


def test_short_items_repeats_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "say blue moon now"), (1, "say blue moon now"), (1, "say blue moon now"), (2, "moon blue")], "doc_id long, text string")
    tests = spark.createDataFrame([(5, "Blue moon")], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.item_id) for r in find_benchmark_items(docs, tests).collect()) == [(0, 5), (1, 5), (1, 5)]
    assert [r.doc_id for r in drop_contaminated(docs, tests).collect()] == [None, 2]
    assert drop_contaminated(docs, tests.limit(0)).count() == 4
    assert find_benchmark_items(docs.limit(0), tests).count() == 0


def test_items_that_share_all_their_words_are_found(spark):
    draw = random.Random(5)
    item, other = (" ".join(made_up_words(draw, 30)) for _ in range(2))
    docs = spark.createDataFrame([(1, f"so {item} it is"), (2, other[:60])], "doc_id long, text string")
    tests = spark.createDataFrame([(1, item), (2, item), (3, other)], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_benchmark_items(docs, tests).collect()) == [(1, 1), (1, 2)]
    variants = [(i, f"{item} {i % 3}") for i in range(50)]  # one template with few endings
    found = find_benchmark_items(docs.selectExpr("doc_id", "replace(text, ' it is', ' 2') as text"), spark.createDataFrame(variants, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, i) for i in range(2, 50, 3)]


def test_a_quoted_item_is_found_before_a_passage_of_its_scattered_words(spark):
    draw = random.Random(4)
    words = made_up_words(draw, 30)
    scattered = draw.sample(words, 30)
    gap = ["gap"] * 200
    texts = [" ".join(x) for x in (words + gap + scattered, scattered + gap + words, scattered + gap + scattered)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: r.first_word for r in find_benchmark_items(docs, tests).collect()}
    assert set(found) == {0, 1} and found[0] < 30 and found[1] > 100


def test_scores_equal_those_of_every_item_and_passage(spark):
    """Every pair that reaches the least score in a plain search over all passages is found, and no other."""
    draw = random.Random(11)
    items = [" ".join(made_up_words(draw, draw.choice([3, 10, 15, 40, 90]))) for _ in range(30)]
    texts = []
    for _ in range(40):
        words = made_up_words(draw, draw.randint(0, 80))
        for item in draw.sample(items, 2):
            part = item.split()
            words += part[:draw.randint(len(part) // 2, len(part))] + made_up_words(draw, draw.randint(0, 20))
        texts.append(" ".join(words))
    texts.append(" ".join(made_up_words(draw, 30_000)) + " " + items[0])
    n, df = len(items), Counter(w for item in items for w in set(item.split()))
    mean = sum(len(item.split()) for item in items) / n
    want = {}
    for i, item in enumerate(items):
        counts = Counter(item.split())
        gain = {w: math.log1p((n - df[w] + 0.5) / (df[w] + 0.5)) * c * 2.2 / (c + 1.2 * (0.25 + 0.75 * counts.total() / mean))
                for w, c in counts.items()}
        answer, width = Counter(w.decode() for w in split_item(item)[1]), 24
        while width < 1.25 * counts.total() + 5:
            width *= 4
        for d, text in enumerate(texts):
            words = text.split()
            for at in range(-width, len(words), width):
                passage = words[max(0, at):at + 2 * width]
                score = sum(g for w, g in gain.items() if w in set(passage)) / sum(gain.values())
                held = (answer & Counter(passage)).total()
                if score >= 0.6 and held >= answer.total() / 2:
                    want[d, i] = max(want.get((d, i), 0), score)
    assert len(want) > 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    # Without the check of word order.
    got = {(r.doc_id, r.item_id): r.score for r in find_benchmark_items(docs, tests, least_overlap=0.0).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[key], score) for key, score in want.items())
