"""Collocations against a plain count of all phrases. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from crease.llm.collocations import collocations


def expected(rows, least, most):
    seen, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                seen[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, counts in seen.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and 100 * a >= 80 * counts[p[i:j]]}
        scored = []
        for p, a in phrases.items():
            if p not in inner:
                score, cut = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        result += [(lang, i, text.decode(), -a, left, right, total[lang], -score)
                   for i, (score, a, text, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(result)


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_collocations_equal_a_plain_count(spark, shards):
    random.seed(shards)
    words = ["a", "B", "cé", "d", "e", "f", "日本"]
    rows = [(" ".join(random.choice(words) + random.choice(["", "", "", " ", "\t", ",", "\n", "\x0b"]) for _ in range(60)),
             random.choice(["en", "de", None])) for _ in range(40)]
    rows += [("New  york City hall", "en")] * 9 + [(None, "en"), ("", None), (" ., !", "fr"), ("x" * 5000, "en"), ("same same same same same", "en")]
    table = spark.createDataFrame(rows, "text string, lang string")
    for least, most in ((3, 2000), (8, 5)):
        got = [tuple(r) for r in collocations(table, least, most, shards=shards, filter_bits=10).collect()]
        assert sorted(got) == expected(rows, least, most)


def test_no_texts_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0
