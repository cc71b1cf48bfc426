"""Token pieces and their packing."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from headway.llm.packing import best_fit, fix_dominating, pack, sequences, token_pieces

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_pieces_hold_the_ids_of_the_public_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [None, "", "a  b \n\n c\t", " it's 12 o'clock <|endoftext|> né", "word " * 40, "x　　y  z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = defaultdict(list)
    for r in sorted(token_pieces(docs, RANKS, capacity=8).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got[r.doc_id]) and r.length == len(r.ids) // 4 and (r.piece == 0 or r.length == 8)
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert got == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}


def least_bins(sizes, capacity):
    """Fewest bins, by trying every place for each size."""
    best = len(sizes)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + sizes[i] <= capacity:
                place(i + 1, [*bins[:b], bins[b] + sizes[i], *bins[b + 1:]])
        place(i + 1, [*bins, sizes[i]])

    place(0, [])
    return best


def test_fixed_bins_belong_to_a_best_packing():
    draw = random.Random(2)
    for _ in range(300):
        capacity = draw.randint(5, 20)
        sizes = sorted((draw.randint(1, capacity) for _ in range(draw.randint(1, 8))), reverse=True)
        left = {s: sizes.count(s) for s in sizes}
        fixed = fix_dominating(left, capacity)
        rest = [s for s, n in left.items() for _ in range(n)]
        assert sum(n for _, n in fixed) + (least_bins(sorted(rest, reverse=True), capacity) if rest else 0) == least_bins(sizes, capacity)
        packed = fixed + best_fit(left, capacity)
        assert sorted(s for p, n in packed for s, c in p for _ in range(n * c)) == sorted(sizes)
        assert all(sum(s * c for s, c in p) <= capacity for p, _ in packed)


def fewest(sizes, capacity):
    """A lower bound: pieces over half a bin never share one, and those of k or more fill what is left."""
    bounds = []
    for k in range(capacity // 2 + 1):
        alone = sum(s > capacity - k for s in sizes)
        large = [s for s in sizes if capacity / 2 < s <= capacity - k]
        small = sum(s for s in sizes if k <= s <= capacity / 2)
        bounds.append(alone + len(large) + max(0, -(-(small - len(large) * capacity + sum(large)) // capacity)))
    return max(bounds)


def test_every_piece_gets_a_place_of_its_own(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice((1, 3, 3, 3, 17, 40, 100, draw.randint(1, 100))), bytes(4)) for i in range(3000)]
    pieces = spark.createDataFrame([(i, n, b * n) for i, n, b in rows], "doc_id long, length long, ids binary")
    packed = pack(pieces, ["doc_id"], capacity=100)
    filled = defaultdict(list)
    for r in packed.collect():
        filled[r.sequence_id].append((r.offset, r.length))
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 100
    assert len(filled) <= fewest([n for _, n, _ in rows], 100) * 1.01
    assert {r.sequence_id: len(r.ids) // 4 for r in sequences(packed).collect()} == {k: sum(n for _, n in v) for k, v in filled.items()}


def test_no_pieces_and_pieces_that_cannot_fit(spark):
    assert pack(spark.createDataFrame([], "doc_id long, length long"), ["doc_id"]).count() == 0
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 1025)], "doc_id long, length long"), ["doc_id"])
