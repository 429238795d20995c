"""Encoding and decoding with a sentence-piece vocabulary by suffix-array matching.

The different words of a batch are laid out as one text whose suffixes are
sorted; a binary search then finds every place where each vocabulary piece
occurs. These places are edges between positions. Relaxed from left to right,
they give the same pieces as merging pairs does.

Supported are byte-pair models with byte fallback in which white space only
begins a piece and texts are not normalised.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.bpe import MergeTable
from crease.llm.texts import Runs, mix, slices

SPACE = "▁"
#: How many pieces of earlier words a task keeps before it starts anew.
REMEMBER = 1 << 22


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of consecutive ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class PieceCodec:
    """Turns texts into piece numbers and back."""

    def __init__(self, model: bytes):
        import sentencepiece
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(vocabulary.vocab_size())
        names = [vocabulary.id_to_piece(i) for i in numbers]
        self.byte_piece = np.array([vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = {names[i]: i for i in numbers if not (
            vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) for p in plain):
            raise ValueError("pieces with white space after a letter are not supported")
        self.longest = max(map(len, plain))
        self.lengths = np.array([len(n) for n in names])
        rank = {p: int(-vocabulary.get_score(i)) for p, i in plain.items()}
        merges = [(plain[p[:i]], plain[p[i:]], plain[p], rank[p], i == self._last_split(p, rank))
                  for p in plain for i in range(1, len(p)) if p[:i] in plain and p[i:] in plain]
        left, right, result, order, last = map(np.array, zip(*merges, strict=True))
        self.table = MergeTable(len(names), left, right, result, order, np.flatnonzero(last))
        # Letters of the vocabulary get small numbers, so that four fit one sort key.
        letters = sorted({c for p in plain for c in p})
        if len(letters) >= 1 << 15:
            raise ValueError("the vocabulary has too many different letters")
        self.letter = np.zeros(0x110000, np.int64)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.values = mix(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
        usable = [(p, i) for p, i in plain.items() if self.table.usable[i]]
        self.pieces = np.array([i for _, i in usable])
        codes = np.zeros((len(usable), -(-self.longest // 4) * 4), np.int64)
        for row, (p, _) in enumerate(usable):
            codes[row, :len(p)] = self.letter[[ord(c) for c in p]]
        self.first = self._keys(codes)
        self.beyond = self._keys(np.where(np.arange(codes.shape[1]) < self.lengths[self.pieces][:, None], codes, 0x7FFF))
        shown = [bytes([int(n[3:5], 16)]) if vocabulary.is_byte(i) else
                 b"" if vocabulary.is_control(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_length = np.array([len(s) for s in shown])
        self.shown_start = np.cumsum(self.shown_length) - self.shown_length
        self._forget()

    @staticmethod
    def _last_split(piece: str, rank: dict[str, int]) -> int:
        """Where the last merge joins a piece that is built from single letters."""
        parts, at = [*piece], 0
        while len(parts) > 1:
            found = [(rank[parts[i] + parts[i + 1]], i) for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in rank]
            if not found:
                return 0
            i = min(found)[1]
            at = len(parts[i]) if len(parts) == 2 else 0
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return at

    @staticmethod
    def _keys(codes: np.ndarray) -> np.ndarray:
        return (codes[:, 0::4] << 45) | (codes[:, 1::4] << 30) | (codes[:, 2::4] << 15) | codes[:, 3::4]

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece number of every occurrence of a piece in a text of letter codes."""
        width = self.first.shape[1]
        padded = np.append(codes, np.zeros(4 * width, np.int64))
        four = (padded[:-3] << 45) | (padded[1:-2] << 30) | (padded[2:-1] << 15) | padded[3:]
        positions = np.flatnonzero(codes)
        # Order by the first 4 letters, then by twice as many, until the longest piece is covered.
        rank = np.unique(four, return_inverse=True)[1]
        covered = 4
        while covered < self.longest:
            later = np.append(rank[covered:], np.zeros(covered, np.int64))
            rank = np.unique(rank << 32 | later, return_inverse=True)[1]
            covered *= 2
        suffixes = positions[np.argsort(rank[positions])]
        begins = four[suffixes]

        def search(wanted: np.ndarray, after: bool) -> np.ndarray:
            # The first four letters narrow the range; the loop settles longer pieces.
            low, high = (np.searchsorted(begins, wanted[:, 0], side) for side in ("left", "right"))
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                less, same = np.zeros(len(open_), bool), np.ones(len(open_), bool)
                for k in range(1, width):
                    key, goal = four[suffixes[middle] + 4 * k], wanted[open_, k]
                    less |= same & (key < goal)
                    same &= key == goal
                right = less | same if after else less
                low[open_[right]] = middle[right] + 1
                high[open_[~right]] = middle[~right]
            return low

        begin = search(self.first, False)
        count = search(self.beyond, True) - begin
        return suffixes[spread(begin, count)], np.repeat(self.pieces, count)

    def _word_pieces(self, points: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of words given as ranges of known letters: all pieces, and begin and number for each word."""
        first = np.cumsum(sizes + 1) - sizes - 1
        codes = np.zeros(int((sizes + 1).sum()), np.int64)
        codes[spread(first, sizes)] = self.letter[points[spread(starts, sizes)]]
        depth = np.arange(len(codes)) - np.repeat(first, sizes + 1)
        at, pieces = self._edges(codes)
        ends = at + self.lengths[pieces]
        last, count = self.table.relax(len(codes), at, ends, pieces, depth[ends])
        node = first + sizes
        number = count[node]
        begin = np.cumsum(number) - number
        found = np.zeros(int(number.sum()), np.int64)
        word = np.arange(len(node))
        while len(word):
            found[begin[word] + count[node] - 1] = last[node]
            node = node - self.lengths[last[node]]
            more = count[node] > 0
            node, word = node[more], word[more]
        return found, begin, number

    def _remembered(self, words: np.ndarray, points: np.ndarray, starts: np.ndarray,
                    sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of each word begin in ``found``, and their number.

        ``words`` are the sorted hashes of different words. Only words that no
        earlier batch had are worked out; a letter outside the vocabulary
        becomes its bytes. The memory starts anew once it is full.
        """
        if len(self.found) > REMEMBER:
            self._forget()
        at = np.searchsorted(self.words, words)
        new = (at == len(self.words)) | (np.append(self.words, np.uint64(0))[at] != words)
        if new.any():
            starts, sizes = starts[new], sizes[new]
            begin, number = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
            plain = self.letter[points[starts]] > 0
            found = np.zeros(0, np.int64)
            if plain.any():
                found, begin[plain], number[plain] = self._word_pieces(points, starts[plain], sizes[plain])
            other = [chr(c).encode() for c in points[starts[~plain]]]
            number[~plain] = [len(b) for b in other]
            begin[~plain] = len(found) + np.cumsum(number[~plain]) - number[~plain]
            found = np.append(found, self.byte_piece[np.frombuffer(b"".join(other), np.uint8)])
            self.begin = np.insert(self.begin, at[new], begin + len(self.found))
            self.number = np.insert(self.number, at[new], number)
            self.words = np.insert(self.words, at[new], words[new])
            self.found = np.append(self.found, found.astype(np.int32))
            at = np.searchsorted(self.words, words)
        return self.begin[at], self.number[at]

    def _forget(self) -> None:
        self.words, self.found = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begin, self.number = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all texts in a row, and how many each text has."""
        escaped = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        points = np.frombuffer("".join(escaped).encode("utf-32-le"), "<u4")
        sizes = np.array([len(e) for e in escaped], np.int64)
        if not len(points):
            return np.zeros(0, np.int64), sizes
        known, space = self.letter[points] > 0, points == ord(SPACE)
        begins = ~known | (space & ~np.append(False, space[:-1])) | ~np.append(False, known[:-1])
        begins[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(np.append(starts, len(points)))
        hashes = Runs(self.values[points]).hashes(starts, starts + lengths)
        words, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        begin, number = self._remembered(words, points, starts[sample], lengths[sample])
        pieces = self.found[spread(begin[which], number[which])].astype(np.int64)
        before = np.append(0, np.cumsum(number[which]))
        text_ends = np.searchsorted(starts, np.cumsum(sizes))
        return pieces, np.diff(before[text_ends], prepend=0)

    def decode(self, pieces: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of consecutive runs of pieces; bytes that are no UTF-8 show as replacement characters."""
        lengths = self.shown_length[pieces]
        data = self.shown[spread(self.shown_start[pieces], lengths)].tobytes()
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))].tolist()
        return [data[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(ends[:-1], ends[1:], strict=True)]


@lru_cache(maxsize=1)
def codec_on_executor(name: str) -> PieceCodec:
    """The codec of a vocabulary file that ``share_vocabulary`` has sent."""
    with open(SparkFiles.get(name), "rb") as f:
        return PieceCodec(f.read())


def share_vocabulary(spark: SparkSession, model_path: str) -> str:
    """Send the vocabulary file to all executors and return its name there."""
    spark.sparkContext.addFile(model_path)
    return os.path.basename(model_path)


def encode_pieces(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """Replace the text column by ``pieces``, the numbers of its vocabulary pieces.

    ``model_path`` is a file that the calling program can read. No begin or end
    marks are added. An empty or NULL text has no pieces. All other columns and
    repeated rows stay.
    """
    name = share_vocabulary(docs.sparkSession, model_path)
    keep = [c for c in docs.columns if c != text_column]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column, 1 << 21):
                pieces, counts = codec_on_executor(name).encode(pc.fill_null(part[text_column], "").to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()),
                                                 pa.array(pieces, pa.int32()))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), lists], [*keep, "pieces"])

    return docs.mapInArrow(encode, docs.select(*keep, F.lit(None).cast("array<int>").alias("pieces")).schema)


def decode_pieces(encoded: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """Replace the ``pieces`` column by both itself and the text it stands for."""
    name = share_vocabulary(encoded.sparkSession, model_path)
    keep = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 250):
                part = batch.slice(at, 250)
                lists = part["pieces"]
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                texts = codec_on_executor(name).decode(lists.flatten().to_numpy(zero_copy_only=False), counts)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(texts, pa.string())],
                                                 [*keep, text_column])

    return encoded.mapInArrow(decode, encoded.withColumn(text_column, F.lit(None).cast("string")).schema)


def document_pieces_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Vocabulary pieces of every document, and whether decoding them gives the text back."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    decoded = decode_pieces(encode_pieces(docs, model_path), model_path)
    return decoded.select("doc_id", F.size("pieces").cast("long").alias("n_tokens"), "pieces",
                          (F.xxhash64("text") == F.col("text_hash")).alias("restored"))
