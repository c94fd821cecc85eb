"""Byte-pair encoding and decoding of texts with a public vocabulary file.

Reads the JSON files of the ``tokenizers`` library whose model is BPE over
byte symbols, and gives the same ids as that library.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_ledger.llm.text_arrays import text_blocks

#: How byte-level files without a pattern of their own split a text.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Room of a worker's caches in characters of text; a full cache starts anew.
PIECE_CACHE = 6 << 20
WORD_CACHE = 10 << 20
#: What an entry takes besides its text, in characters.
ENTRY = 16
#: Longer text is not kept, as it hardly ever comes again.
LONGEST_KEPT = 256


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a vocabulary:
    the byte's own Latin-1 character, or the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Cache(dict):
    """A dict that fills itself with ``compute(text)`` and keeps texts of at
    most ``room`` characters in all, ENTRY more counted for each."""

    def __init__(self, compute, room: int):
        super().__init__()
        self._compute = compute
        self._room = self._left = room

    def __missing__(self, text: str):
        value = self._compute(text)
        if len(text) <= LONGEST_KEPT:
            self._left -= len(text) + ENTRY
            if self._left < 0:
                self.clear()
                self._left = self._room - len(text) - ENTRY
            self[text] = value
        return value


class BytePairs:
    """A vocabulary with its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary: dict[str, int] = model["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*vocabulary.values(), *added.values()]) + 1)
        for token, number in [*vocabulary.items(), *added.items()]:
            self.tokens[number] = token
        suffix = model.get("end_of_word_suffix") or ""
        symbols = byte_symbols()
        self._inner = [vocabulary.get(s) for s in symbols]
        self._last = [vocabulary.get(s + suffix) for s in symbols]
        self._merges = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self._merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self._added = added
        self._split_added = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        self._lower = any(s["type"] == "Lowercase" for s in steps)
        self._compose = any(s["type"] == "NFC" for s in steps)
        parts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        own = [p["pattern"]["Regex"] for p in parts if p["type"] == "Split"]
        self._words = regex.compile(own[0] if own else BYTE_LEVEL_PATTERN)
        self.word_ids = Cache(self._merge, WORD_CACHE)
        #: Ids of text between spaces as int32 bytes, and the length of such text with a space before it.
        self.piece_ids = Cache(lambda piece: np.array(self.encode(piece), np.int32).tobytes(), PIECE_CACHE)
        self.piece_lengths = Cache(lambda piece: len(self.encode(" " + piece)), PIECE_CACHE)

    def _merge(self, word: str) -> list[int]:
        """Ids of one word: the adjacent pair of lowest rank is merged, leftmost
        first, until no pair of neighbours is in the merge table."""
        data = word.encode("utf-8")
        ids = [self._inner[b] for b in data]
        ids[-1] = self._last[data[-1]]
        merges = self._merges
        size = len(ids)
        following = list(range(1, size + 1))
        previous = list(range(-1, size - 1))
        queue = []
        for at in range(size - 1):
            found = merges.get((ids[at], ids[at + 1]))
            if found:
                queue.append((found[0], at, ids[at], ids[at + 1], found[1]))
        heapify(queue)
        while queue:
            _, at, left, right, merged = heappop(queue)
            beside = following[at]
            if ids[at] != left or beside >= size or ids[beside] != right:
                continue  # one of the two has been merged since
            ids[at] = merged
            ids[beside] = -1
            after = following[at] = following[beside]
            before = previous[at]
            if after < size:
                previous[after] = at
                found = merges.get((merged, ids[after]))
                if found:
                    heappush(queue, (found[0], at, merged, ids[after], found[1]))
            if before >= 0:
                found = merges.get((ids[before], merged))
                if found:
                    heappush(queue, (found[0], before, ids[before], merged, found[1]))
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens become those tokens."""
        ids: list[int] = []
        for part in self._split_added.split(text) if self._split_added else [text]:
            if part in self._added:
                ids.append(self._added[part])
                continue
            if self._compose and not part.isascii():
                part = unicodedata.normalize("NFC", part)
            if self._lower:
                # The sigma at the end of a word is lowered like any other.
                part = part.replace("Σ", "σ").lower()
            for word in self._words.findall(part):
                ids += self.word_ids[word]
        return ids


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> BytePairs:
    """The vocabulary of a file, read once in each process."""
    return BytePairs(path)


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Sends a vocabulary file to every executor; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shipped_vocabulary(name: str) -> BytePairs:
    """In a task: the vocabulary file that ``ship_vocabulary`` has sent."""
    return load_vocabulary(SparkFiles.get(name))


def encode_texts(docs: DataFrame, vocabulary_file: str, text_column: str = "text",
                 ids_column: str = "token_ids") -> DataFrame:
    """Adds the token ids of each whole text as ``array<int>``.

    The vocabulary must split texts at white space and drop it.  A null or
    empty text has no tokens.  A column that has the new name is replaced.
    """
    name = ship_vocabulary(docs.sparkSession, vocabulary_file)
    kept = [c for c in docs.columns if c != ids_column]
    at = kept.index(text_column)
    schema = docs.select(*kept).schema.add(ids_column, T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shipped_vocabulary(name).piece_ids
        for batch in batches:
            for block in text_blocks(batch.column(at)):
                rows = batch.slice(block.first, len(block.starts))
                encoded = [b"".join(map(pieces.__getitem__, (text or "").split(" "))) for text in rows.column(at).to_pylist()]
                offsets = np.cumsum([0] + [len(e) // 4 for e in encoded])
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                yield pa.RecordBatch.from_arrays([*rows.columns, ids], [*kept, ids_column])

    return docs.select(*kept).mapInArrow(run, schema)


def _joined(strings: pa.Array, ids: pa.ListArray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, strings.take(ids.values)), " ")


def decode_tokens(encoded: DataFrame, vocabulary_file: str, ids_column: str = "token_ids",
                  decoded_column: str = "decoded", ids_text_column: str = "ids_text") -> DataFrame:
    """Adds the text that token ids stand for, and the ids written in decimal.

    The vocabulary names no way of joining tokens, so their strings are
    concatenated with single spaces between them.  No ids give an empty text.
    """
    name = ship_vocabulary(encoded.sparkSession, vocabulary_file)
    kept = [c for c in encoded.columns if c not in (decoded_column, ids_text_column)]
    at = kept.index(ids_column)
    schema = encoded.select(*kept).schema.add(decoded_column, "string").add(ids_text_column, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shipped_vocabulary(name).tokens)
        numbers = pa.array([str(i) for i in range(len(tokens))])
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = batch.slice(first, 256)
                ids = rows.column(at)
                ids = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), ids.flatten())
                yield pa.RecordBatch.from_arrays([*rows.columns, _joined(tokens, ids), _joined(numbers, ids)],
                                                 [*kept, decoded_column, ids_text_column])

    return encoded.select(*kept).mapInArrow(run, schema)


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def round_trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every text of the table ``documents``; returns the
    token count and fingerprints of the ids and of the decoded text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    path = vocabulary_path("word_bpe_49k.json")
    encoded = encode_texts(docs, path).select("doc_id", "token_ids")
    return decode_tokens(encoded, path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("ids_text", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
