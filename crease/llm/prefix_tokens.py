"""Exact token counts at every prefix of a text.

One pass over a text stores by how much the token count changes with each
character, so that "how many tokens are the first n characters" and "how many
characters fit a budget" are later answered from the stored steps, without
encoding anything again.

Supported are tokenizer files (JSON) with byte-level merges inside words that
end in a word-end mark, lower-casing and NFC normalisation.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.bpe import MergeTable
from crease.llm.texts import LETTER_VALUES, Runs, mix, slices


LETTERS_WITH_MARKS = regex.compile(r"(?s).[\p{M}\u1160-\u11ff]*")

#: How supported tokenizer files split a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACES, LETTERS, NUMBERS = 1, 2, 3


def _code_point_kinds() -> np.ndarray:
    """SPACES, LETTERS, NUMBERS or 0 for every code point."""
    every = np.arange(0x110000, dtype="<u4")
    every[0xD800:0xE000] = 0
    text = every.tobytes().decode("utf-32-le")
    kinds = np.zeros(0x110000, np.uint8)
    for kind, name in ((SPACES, "White_Space"), (LETTERS, "L"), (NUMBERS, "N")):
        for m in regex.finditer(rf"\p{{{name}}}+", text):
            kinds[m.start():m.end()] = kind
    return kinds


def _letter_bytes() -> dict[str, int]:
    """The byte that each printable character of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return {chr(b) if b in shown else chr(next(spare)): b for b in range(256)}


class _TokensOfLength:
    """Finds tokens of one length in a text by the hashes of its substrings."""

    def __init__(self, tokens: list[tuple[bytes, int]], length: int):
        text = np.frombuffer(b"".join(t for t, _ in tokens), np.uint8)
        starts = np.arange(len(tokens)) * length
        hashes = Runs(LETTER_VALUES[text]).rough(starts, starts + length)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.numbers = np.append(np.array([n for _, n in tokens])[order], -1)
    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are tokens, and their numbers."""
        at = np.searchsorted(self.hashes, hashes)
        rows = np.flatnonzero(self.hashes[at] == hashes)
        return rows, self.numbers[at[rows]]


class PrefixCounter:
    """Token-count steps of texts: one signed byte per character, the change in the
    number of tokens when the prefix grows by it."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if all(p.get("pattern", {}).get("Regex") != WORDS for p in spec["pre_tokenizer"]["pretokenizers"]):
            raise ValueError("this tokenizer file splits words in a way that is not supported")
        vocab, end, byte_of = model["vocab"], model["end_of_word_suffix"], _letter_bytes()
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right, result = (np.array([vocab[f(m)] for m in merges]) for f in (
            lambda m: m[0], lambda m: m[1], lambda m: m[0] + m[1]))
        every = np.arange(len(merges))
        self.table = MergeTable(max(vocab.values()) + 1, left, right, result, every, every)
        lengths: dict[tuple[bool, int], list[tuple[bytes, int]]] = {}
        for token, number in vocab.items():
            closes = token.endswith(end) and token != end
            body = bytes(byte_of[c] for c in (token[:-len(end)] if closes else token) if c in byte_of)
            if self.table.usable[number]:
                lengths.setdefault((closes, len(body)), []).append((body, number))
        self.tokens = {key: _TokensOfLength(found, key[1]) for key, found in lengths.items()}
        self.longest = max(length for _, length in lengths)
        if self.longest > 127:
            raise ValueError("tokens of more than 127 bytes don't fit the stored steps")
        # Marks by hash what tokens begin with, so that a search goes no further than a token can reach.
        self.beginnings = np.zeros((self.longest + 1, 1 << 18), bool)
        for (_, length), found in lengths.items():
            text = np.frombuffer(b"".join(t for t, _ in found), np.uint8)
            runs, at = Runs(LETTER_VALUES[text]), np.arange(len(found)) * length
            for n in range(1, length + 1):
                self.beginnings[n, runs.rough(at, at + n) >> np.uint64(46)] = True
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.kinds = _code_point_kinds()
        self.values = mix(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))

    def steps(self, texts: list[str]) -> list[bytes]:
        """The steps of each text."""
        plain = [i for i, t in enumerate(texts) if t.isascii() and "<|" not in t or not self.special.search(t)
                 and "\u0130" not in t and unicodedata.is_normalized("NFC", t)]
        found = [b""] * len(texts)
        steps = self._plain("\n".join([texts[i] for i in plain])).tobytes()
        at = 0
        for i in plain:
            found[i] = steps[at:at + len(texts[i])]
            at += len(texts[i]) + 1
        for i in set(range(len(texts))).difference(plain):
            found[i] = self._with_special(texts[i])
        return found

    def _with_special(self, text: str) -> bytes:
        """Steps of a text in which special tokens are written out; each counts as one token."""
        done, at = [], 0
        for m in self.special.finditer(text):
            inner = self._composed(text[at:m.end()])
            before = int(inner[:m.start() - at].sum(dtype=np.int64))
            cut = int(inner[:-1].sum(dtype=np.int64))
            done += [inner[:-1].tobytes(), np.int8(before + 1 - cut).tobytes()]
            at = m.end()
        return b"".join([*done, self._composed(text[at:]).tobytes()])

    def _composed(self, text: str) -> np.ndarray:
        """Steps of a text whose characters may join under NFC or grow when lower-cased.

        A cut between a letter and its marks counts as the cut before the letter.
        """
        groups = LETTERS_WITH_MARKS.findall(text)
        normal = ["".join(c.lower() for c in unicodedata.normalize("NFC", g)) for g in groups]
        counts = np.append(np.cumsum(self._plain("".join(normal)), dtype=np.int64), 0)
        ends = np.cumsum([len(n) for n in normal], dtype=np.int64) - 1
        steps = np.zeros(len(text), np.int8)
        steps[np.cumsum([len(g) for g in groups], dtype=np.int64) - 1] = np.diff(counts[ends], prepend=0)
        return steps

    def _plain(self, text: str) -> np.ndarray:
        """Steps of a text in composed form."""
        text = text.replace("\u03a3", "\u03c3").lower()
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        steps = np.zeros(len(points), np.int8)
        kinds = np.append(self.kinds[points], [SPACES] * 3)
        begins = (kinds[:-3] != SPACES) & ((np.diff(kinds[:-3], prepend=SPACES) != 0) | (kinds[:-3] == NUMBERS))
        quotes = np.flatnonzero(begins & (points == ord("'")) & (kinds[1:-2] == LETTERS))
        following = np.append(points, [0, 0])[quotes[:, None] + [1, 2]]
        short = quotes[np.isin(following[:, 0], [ord(c) for c in "stmd"])]
        long = quotes[np.isin(following[:, 0] << 8 | following[:, 1], [ord(c[0]) << 8 | ord(c[1]) for c in ("re", "ve", "ll")])]
        begins = np.append(begins, [False] * 3)
        begins[[*(short + 1), *(long + 1)]] = False
        for after in (short + 2, long + 3):
            begins[after[kinds[after] == LETTERS]] = True
        starts = np.flatnonzero(begins)
        if not len(starts):
            return steps
        stops = np.flatnonzero(begins | (kinds == SPACES))
        ends = stops[np.searchsorted(stops, starts, "right")]

        # Each different word is worked out once.
        hashes = Runs(self.values[points]).hashes(starts, ends)
        _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        data = np.frombuffer(text.encode(), np.uint8)
        sizes = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        offsets = np.append(0, np.cumsum(sizes))
        of_word, begin = self._word_steps(data, offsets[starts[sample]], offsets[ends[sample]])
        lengths = ends - starts
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        steps[np.repeat(starts, lengths) + inside] = of_word[np.repeat(begin[which], lengths) + inside]

        # A cut contraction is an apostrophe and letters, which are words of their own.
        for at, size in ((short, 2), (long, 3)):
            if len(at):
                whole = sum(steps[at + i].astype(np.int64) for i in range(size))
                for i in range(size - 1):
                    steps[at + i] = 1
                steps[at + size - 1] = whole - (size - 1)
        return steps

    def _word_steps(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Steps of words given as byte ranges, every prefix taken as a whole word; and where each word's steps begin."""
        size = ends - starts
        first = np.cumsum(size + 1) - size - 1
        depth = np.arange(first[-1] + size[-1] + 1) - np.repeat(first, size + 1)
        room = np.repeat(size, size + 1) - depth
        data = np.append(text, 0)[np.repeat(starts, size + 1) + depth]
        data[room == 0] = 0
        runs = Runs(LETTER_VALUES[data])
        opened, closed = [], []
        at = np.flatnonzero(room)
        for length in range(1, self.longest + 1):
            at = at[room[at] >= length]
            if not len(at):
                break
            hashes = runs.rough(at, at + length)
            going = self.beginnings[length, hashes >> np.uint64(46)]
            at, hashes = at[going], hashes[going]
            for closes, edges in ((False, opened), (True, closed)):
                if (closes, length) in self.tokens:
                    rows, token = self.tokens[closes, length].find(hashes)
                    edges.append((at[rows], at[rows] + length, token))
        from_, to, tokens = (np.concatenate(x) for x in zip(*opened, strict=True))
        last, count = self.table.relax(len(data), from_, to, tokens, depth[to])
        from_, to, tokens = (np.concatenate(x) for x in zip(*closed, strict=True))
        fits = self.table.fit(last[from_], tokens)
        whole = np.zeros(len(data), np.int64)
        whole[to[fits]] = count[from_[fits]] + 1
        # A letter ends where no continuation byte follows.
        nodes = np.flatnonzero((depth == 0) | ((data & 0xC0) != 0x80))
        return np.diff(whole[nodes], prepend=0).astype(np.int8), np.searchsorted(nodes, first) + 1


@lru_cache(maxsize=2)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def prefix_token_counts(docs: DataFrame, definition: str, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Token counts at every prefix of every text.

    ``definition`` is the content of the tokenizer file. Returns one row per
    input row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` of the whole text and
    ``prefix_steps``, one signed byte per character whose running sum is the
    token count of the prefix ending there. Special tokens written out in a
    text count as one token. A NULL text is an empty one with no tokens. Other
    columns are dropped; repeated rows are kept.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in batches:
            for part in slices(batch, "text"):
                steps = counter.steps(pc.fill_null(part["text"], "").to_pylist())
                sums = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
                size = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], size, pa.array(sums, pa.int64()), pa.array(steps, pa.binary())],
                    ["id", "n_bytes", "n_tokens", "prefix_steps"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, prefix_steps binary")
            .withColumnRenamed("id", id_column))


def tokens_before(steps: bytes, position: int) -> int:
    """Tokens of the prefix of ``position`` characters."""
    return int(np.frombuffer(steps, np.int8)[:position].sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def document_token_counts_job(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                              limit: int = 2048) -> DataFrame:
    """Token count of every document, and whether it exceeds a model's input length."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    counted = prefix_token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"), definition)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
