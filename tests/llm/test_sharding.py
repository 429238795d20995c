"""Shards of near-equal size. All texts are made up for the test."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np

from crease.llm.sharding import assign_shards, place_vectors

SCHEMA = "doc_id long, text string, shard string, size int"


def test_each_vector_goes_where_the_dot_product_is_highest():
    demands = np.array([[4, 1], [1, 4], [3, 3], [1, 1], [1, 1]], float)
    left = np.full((2, 2), 0.5)
    share = demands / demands.sum(0)
    expected = {}
    for i in sorted(range(5), key=lambda i: -share[i].max()):
        fitting = [b for b in range(2) if (left[b] >= share[i] - 1e-12).all()] or range(2)
        expected[i] = max(fitting, key=lambda b: (left[b] @ share[i], -b))
        left[expected[i]] -= share[i]
    assert place_vectors(demands, 2).tolist() == [expected[i] for i in range(5)]


def test_shards_are_even_and_numbered_without_gaps(spark):
    texts = [None, "", "é ü", *("word " * (i % 50) + str(i % 500) for i in range(2000)), *["the same text"] * 1000]
    table = spark.createDataFrame([(i if i else None, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)
    rows = assign_shards(table, 4).collect()
    sizes, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r.doc_id or 0] or ""
        assert (r["size"], r.tokens, r.text_crc32) == (len(text.encode()) + 1, len(text.split()), zlib.crc32(text.encode()))
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        places[text].add(r.shard)
    assert len(rows) == len(texts) and set(sizes) == set(range(4))
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {t for t, p in places.items() if len(p) > 1} == {"the same text"}


def test_no_documents_fill_no_shards(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0
