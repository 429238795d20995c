"""Text preparation operators on small rows, against brute force, round trips and the tokenizer libraries.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import re
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crease.llm import (embedding_neighbours, ngram_join, piece_codec, prefix_tokens, quality_classifier,
                        repeated_passages, sequence_packing, text_features, toxicity_classifier, web_archive)
from crease.llm.texts import slices

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer folder")

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
ODD = [None, "", " \n\t ", "one", "It's we're they'll I'd <|endoftext|>x", "é é İ Σ 日本語 🙂\x00", "a" * 3000,
       LONG, LONG, LONG.upper(), " ".join(WORDS[:-20]), "x y z x y z x y z x y z x y z x y z", "%%% $$$ || ## line\nline\nline\n\n"]


def docs(spark, texts=ODD):
    rows = [(i, t, "en" if i % 3 else None, "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@needs_tokenizers
def test_token_counts_at_every_prefix(spark):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        counted = prefix_tokens.prefix_token_counts(docs(spark), f.read()).collect()
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    assert len(counted) == len(ODD)
    for row in counted:
        text = ODD[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens, len(row.prefix_steps)) == (len(text.encode()), count(text), len(text))
        if row.doc_id == 4:
            assert [prefix_tokens.tokens_before(row.prefix_steps, i) for i in range(len(text) + 1)] == [
                count(text[:i]) for i in range(len(text) + 1)]
            cut = prefix_tokens.longest_prefix(row.prefix_steps, 5)
            assert count(text[:cut]) <= 5


@needs_tokenizers
def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    import sentencepiece
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = piece_codec.encode_pieces(docs(spark), path)
    assert encoded.columns == ["doc_id", "lang", "source", "n_chars", "pieces"]
    for row in piece_codec.decode_pieces(encoded, path).collect():
        text = ODD[row.doc_id] or ""
        assert row.pieces == library.encode(text)
        assert row.text == text


def components(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("job", [ngram_join.ngram_join, pytest.param(sequence_packing.pack_sequences, marks=needs_tokenizers)])
def test_long_texts_reach_python_in_small_batches(spark, job, monkeypatch, scratch):
    def noted(batch, *more):
        with open(os.path.join(scratch, str(batch.nbytes)), "w"):
            return slices(batch, *more)

    monkeypatch.setattr(sys.modules[job.__module__], "slices", noted)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    rows = spark.range(0, 1500, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("made-up text "), 1000).alias("text"))
    job(rows).count()
    assert 0 < max(map(int, os.listdir(scratch))) < 5e6
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


@needs_tokenizers
def test_measuring_texts_takes_little_memory():
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as f:
        codec = piece_codec.PieceCodec(f.read())
    random = np.random.default_rng(5)
    texts = [" ".join("".join(w) for w in random.choice(list("aeinorst"), (300, 9))) for _ in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    tracemalloc.start()
    for part in slices(batch, "text", sequence_packing.SLICE):
        codec.encode(part["text"].to_pylist())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6


def test_hashing_long_batches_takes_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array(["some words in a made-up text " * 100] * 4000)], ["text"])
    tracemalloc.start()
    for part in slices(batch, "text"):
        text_features.hashed_words(part["text"], 20, (4, 5, 6, 7))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120e6


def test_near_copies_equal_brute_force(spark):
    texts = [*ODD, *(" ".join(WORDS[i:i + 60]) for i in range(0, 40, 2)), "One  two", "one two", "one two three four five six"]
    sets = []
    for text in texts:
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    linked = [(i, j) for i in range(len(sets)) for j in range(i)
              if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    group = components(range(len(sets)), linked)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_join(docs(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_only_crowded_runs_have_their_sets_counted(spark, monkeypatch):
    rows = [(3 * i + j, " ".join([f"p{i}x{k}" for k in range(30)] + [f"q{i}x{j}x{k}" for k in range(20)]))
            for i in range(20) for j in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    counted, count = [], ngram_join._met
    monkeypatch.setattr(ngram_join, "_met", lambda texts: counted.append(texts.count()) or count(texts))
    for few in (ngram_join.FEW, 1):
        monkeypatch.setattr(ngram_join, "FEW", few)
        assert all(r.doc_id == r.component_id for r in ngram_join.ngram_join(table).collect())
    assert counted[0] == 0 < counted[1]


def test_group_of_near_copies_needs_few_comparisons(spark, monkeypatch):
    """Copies of one made-up text, each with some words changed: many are links of others, but not of the first."""
    random = np.random.default_rng(5)
    texts = []
    for i in range(240):
        words = [f"w{k}" for k in range(150)]
        for k in random.choice(150, random.integers(0, 7), replace=False):
            words[k] = f"new{i}x{k}"
        texts.append(" ".join(words))
    compared = []
    linked = ngram_join._linked
    monkeypatch.setattr(ngram_join, "_linked", lambda pairs, runs: compared.append(pairs.count()) or linked(pairs, runs))
    got = {r.doc_id: r.component_id for r in ngram_join.ngram_join(docs(spark, texts)).collect()}

    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for t in texts]
    near = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 75 * len(a | b)]
    assert got == components(range(len(sets)), near)
    assert sum(compared) < 12 * len(texts)


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(6, 8))
    vectors = [*(base[i % 6] + 0.05 * random.normal(size=8) for i in range(60)), base[0], base[0], 3 * base[0]]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 5]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, base[0].tolist(), None)]
    linked = []
    for i, u, a in rows[:63]:
        for j, v, b in rows[:63]:
            if i < j and a == b and np.dot(u, v) / np.linalg.norm(u) / np.linalg.norm(v) >= 0.98:
                linked.append((i, j))
    group = components([r[0] for r in rows], linked)
    times = collections.Counter(x for pair in linked for x in pair)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in embedding_neighbours.embedding_neighbours(table, block_bytes=600).collect()}
    assert got == {i: (times[i], group[i], group[i] == i) for i, _, _ in rows}


def test_classifiers_separate_held_out_texts(spark):
    random = np.random.default_rng(5)
    texts, labels = [], []
    for i in range(600):
        bad = i % 4 == 0
        some = [*random.choice(WORDS, 40), *(["zork", "blarg"] if bad else [])]
        texts.append(" ".join(w + "%%%" if bad else w for w in random.permutation(some)))
        labels.append((i, int(not bad), int(bad)))
    table = docs(spark, [*texts, None, ""])
    known = spark.createDataFrame([*labels, (9999, None, None)], "doc_id long, quality int, toxic int")
    for scores, column in ((quality_classifier.quality_scores, 1), (toxicity_classifier.toxicity_scores, 2)):
        rows = scores(table, known).collect()
        assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
        held = [r for r in rows if r.held_out and r.doc_id < 600]
        assert np.mean([r.predicted == labels[r.doc_id][column] for r in held]) > 0.95
        kept = scores(table, known, keep_columns=True)
        assert kept.columns == [*table.columns, "held_out", "score", "predicted"]
        assert scores(table, known.limit(0)).count() == 602
    only_toxic = toxicity_classifier.toxicity_scores(table, known.where("toxic = 1")).where("doc_id < 600").collect()
    assert np.mean([r.predicted == labels[r.doc_id][2] for r in only_toxic]) > 0.95


def test_archive_round_trip(spark, scratch):
    bodies = [None, "", "same", "same", "same", "é" * 50_000, "a\r\n\r\nb"]
    pages = spark.createDataFrame([(i, f"http://x.example/{i} ü", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{scratch}/bundles", f"{scratch}/index", frame_bytes=100)
    rows = {r.page_id: r for r in web_archive.read_archive(spark, f"{scratch}/bundles").collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {0: 1, 1: None, 2: 4, 3: 4, 4: None, 5: None, 6: None}
    files = {re.search("bundle=([0-9a-f]+)", f.path)[1]: bytes(f.content) for f in
             spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{scratch}/bundles").collect()}
    for place in spark.read.parquet(f"{scratch}/index").collect():
        headers, payload = web_archive.read_record(files[place.bundle], place.frame, place.offset)
        body = (bodies[place.id] or "").encode()
        assert payload == (body if rows[place.id].record_type == "response" else b"")
        assert rows[place.id].payload_digest == web_archive.payload_digest(body)


def test_repeated_passage_stays_once(spark):
    passage = " ".join(" ".join(WORDS[i:i + 12]) + "." for i in range(0, 60, 12))
    texts = [f"Alpha starts here. {passage} Alpha ends.", f"Beta starts here.\n{passage}\nBeta ends.", "Clean text. Of its own.", None, ""]
    table = docs(spark, texts).withColumn("removed", F.lit(1))
    rows = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(table).collect()}
    assert [rows[i].text for i in range(5)] == [texts[0], "Beta starts here.\nBeta ends.", *texts[2:]]
    assert len(rows[1].removed) == 1 and not rows[0].removed


def test_repeated_passages_are_cut_to_their_end(spark):
    uneven = " ".join(" ".join(WORDS[a:b]) + "." for a, b in ((0, 60), (60, 80), (80, 100)))
    lines = "\n".join(" ".join(WORDS[i:i + 3]) for i in range(200, 230, 3))
    few = "\n".join(WORDS[300:303])
    texts = [f"{uneven} Alpha ends.", f"Beta starts. {uneven} Beta ends.", f"Gamma.\n{lines}", f"Delta.\n{lines}", lines,
             f"Eps.\n{few}\nEps ends.", f"Zeta.\n{few}\nZeta ends.", f"Eta.\n{' '.join(WORDS[60:80])}. {' '.join(WORDS[80:100])}.", uneven]
    rows = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(docs(spark, texts)).collect()}
    assert [rows[i] for i in range(9)] == [texts[0], "Beta starts. Beta ends.", texts[2], "Delta.\n", "", *texts[5:7], "Eta.\n", ""]


def test_copies_that_begin_and_end_inside_sentences_are_cut(spark):
    random = np.random.default_rng(8)
    prose = lambda name, n: [f"{name}{i}" + ("." if random.random() < 0.07 else "") for i in range(n)]
    passages = [prose(f"p{k}x", 80) for k in range(12)]
    texts = [[*prose(f"a{i}x", 25), *passages[i % 12], *prose(f"z{i}x", 25)] for i in range(36)]
    rows = repeated_passages.remove_repeated_passages(docs(spark, [" ".join(t) for t in texts])).collect()
    lost = 0
    for r in rows:
        kept = collections.Counter(words(r.text))
        # What a plain comparison of all runs of 50 words finds: everything that an earlier text has, and no more.
        repeated = passages[r.doc_id % 12] if r.doc_id >= 12 else []
        gone = collections.Counter(texts[r.doc_id]) - kept
        assert not gone - collections.Counter(repeated)
        assert sum(gone.values()) >= 0.5 * len(repeated)
        lost += sum(gone.values())
    assert lost >= 0.8 * 24 * 80


@needs_tokenizers
def test_sequences_hold_every_token_once(spark):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    rows = sequence_packing.pack_sequences(docs(spark), capacities=(16, 64, 256)).collect()
    places = collections.Counter()
    for r in rows:
        assert r.used == sum(p.places for p in r.pieces) <= r.capacity
        assert all(c >= r.capacity or c < r.used for c in (16, 64, 256))
        places.update((p.doc_id, p.start + k) for p in r.pieces for k in range(p.places))
    assert places == {(i, k): 1 for i, t in enumerate(ODD) for k in range(len(library.encode(t or "")) + 1)}


@pytest.mark.parametrize("job", [
    ngram_join.ngram_join, repeated_passages.remove_repeated_passages,
    pytest.param(sequence_packing.pack_sequences, marks=needs_tokenizers)])
def test_empty_tables_give_empty_results(spark, job):
    assert job(docs(spark).limit(0)).count() == 0
