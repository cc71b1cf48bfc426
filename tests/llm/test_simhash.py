"""SimHash fingerprints, the Hamming index and the groups they form."""

import re

import numpy as np
import xxhash

from headway.llm import simhash
from headway.llm.common import components
from headway.llm.simhash import drop_near_duplicates, fingerprint, linked_groups, near_duplicates


def plain_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_follows_its_definition():
    for text in (None, "", " \t\n", "One", "one TWO", "A b\xa0c d Éa é a b c", "a b c " * 3000):
        assert fingerprint(text) == plain_fingerprint(text)


def test_index_links_what_a_comparison_of_all_codes_links():
    draw = np.random.default_rng(5)
    seeds = draw.integers(0, 1 << 63, 12, np.uint64)
    codes = np.unique(np.array([s ^ np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 24, n).astype(np.uint64))
                                for s in seeds for n in draw.integers(1, 6, 40)]))
    buckets = draw.integers(0, 3, len(codes))
    got = linked_groups(buckets, codes, 3)
    links = [(i, j) for i in range(len(codes)) for j in range(i)
             if buckets[i] == buckets[j] and int(codes[i] ^ codes[j]).bit_count() <= 3]
    want = roots(range(len(codes)), links)
    assert len(set(zip(got.tolist(), (want[i] for i in range(len(codes)))))) == len(set(got.tolist())) == len(set(want.values()))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 150), (150, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100), 150: 150, 200: 150}


def test_groups_match_a_comparison_of_all_documents(spark):
    base = [f"w{i * i % 97} x{i % 31}" for i in range(400)]
    texts = [None, "", "one", "one", " ".join(base)]
    for i in range(12):  # made-up near copies with one to twelve words changed
        changed = list(base)
        for j in range(i + 1):
            changed[(j * 29 + i * 31) % 400] = f"new{j}"
        texts.append(" ".join(changed))
    ids = [50 - i for i in range(len(texts))]
    prints = {i: plain_fingerprint(t) for i, t in zip(ids, texts)}
    want = roots(ids, [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 3])
    docs = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, component long").repartition(4)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == {i: (prints[i], want[i]) for i in ids}
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(set(want.values()))


def test_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (4, "a"), (4, "a"), (None, "b c d e")], "doc_id long, text string")
    assert sorted((r.component_id or 0) for r in near_duplicates(docs).collect()) == [0, 4, 4, 4, 4]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_large_buckets_are_dealt_again_without_losing_links(spark, monkeypatch):
    draw = np.random.default_rng(8)
    seed = int(draw.integers(0, 1 << 63))
    codes = sorted({seed ^ sum(1 << int(b) for b in draw.choice(64, n, replace=False)) for n in range(6) for _ in range(30)})
    nodes = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c, i) for i, c in enumerate(codes)], "fingerprint long, node long")

    def met(rows):
        inside = {}
        for r in rows:
            inside.setdefault(r.bucket, []).append(r.node)
        return {(a, b) for group in inside.values() for a in group for b in group if a < b}, max(map(len, inside.values()))

    near = {(a, b) for b in range(len(codes)) for a in range(b) if (codes[a] ^ codes[b]).bit_count() <= 3}
    pairs, largest = met(simhash.deal_codes(nodes, 3).collect())
    monkeypatch.setattr(simhash, "LARGE_BUCKET", 10)
    again, smaller = met(simhash.deal_codes(nodes, 3).collect())
    assert near and near <= pairs and near <= again and smaller < largest
