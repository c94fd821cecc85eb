"""Finds passages of benchmark items in documents, edited ones included.

Texts are compared as word sequences; a passage may differ from an item by
one edited word in five.  A passage with so few edits leaves at least one run
of the item's words intact, so item-sized windows are laid where a document
holds such a run.  Windows and items are embedded by random walks (CGK), which
turn a small edit distance into a small Hamming distance.  A window that agrees
with the item in one of many small samples of positions is a candidate, and
candidates are verified by their exact edit distance.  How many walks an item
needs follows from its length and the share of passages to be found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_ledger.llm.text_arrays import ALPHANUMERIC, LOWER, Block, SpanHasher, mix, text_blocks, word_spans

#: Items per pass over the documents; larger sets take several passes.
ITEMS_PER_PASS = 20_000
#: Words of windows that are compared together.
WINDOW_WORDS = 1 << 20
#: Share of passages at the edit bound that the samples must make candidates.
RECALL = 0.99
#: Samples drawn from the embeddings of each walk.
SAMPLES = 256
#: Where this many walks do not reach RECALL, all windows are candidates.
MOST_WALKS = 24


@dataclass(frozen=True)
class Item:
    id: object
    words: np.ndarray
    edits: int

    @property
    def intact(self) -> int:
        """Words in the longest run that the allowed edits cannot all break."""
        return len(self.words) // (self.edits + 1)


def words_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and each text's first word."""
    data = LOWER[block.data]
    starts, ends, first = word_spans(Block(block.first, data, block.starts, block.ends), ALPHANUMERIC)
    return SpanHasher(data)(starts, ends), first


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words."""
    runs = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for k in range(length):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(runs)]
    return mix(runs)


_STEPS = np.random.default_rng(41).integers(1 << 61, 1 << 62, 509, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def embed(windows: np.ndarray, walk: int) -> np.ndarray:
    """The CGK embedding of rows of word hashes, one column for each row.

    At each step a row writes the word it stands on, then moves on by one word
    or stays, as a random bit for this walk, step and word tells.  Two rows that
    an insertion or deletion has put out of step fall into step again later.
    Of each word only its last 16 bits are written.
    """
    rows, width = windows.shape
    padded = np.concatenate([windows, np.zeros((rows, 1), np.uint64)], axis=1).ravel()
    at = np.arange(rows) * (width + 1)
    last = at + width
    written = np.empty((2 * width, rows), np.uint16)
    salt = mix(np.array([walk + 1], np.uint64))
    for step in range(2 * width):
        word = padded[at]
        written[step] = word
        at = np.minimum(at + (((word ^ salt) * _STEPS[step % len(_STEPS)]) >> np.uint64(63)).astype(np.int64), last)
    return written


@dataclass(frozen=True)
class Sampling:
    """How many positions a sample has, and how many walks are sampled."""

    positions: int
    walks: int


@lru_cache(maxsize=None)
def sampling_for(size: int, edits: int) -> Sampling | None:
    """The sampling that finds RECALL of the passages with ``edits`` edited words.

    Made-up items are edited by substitutions, insertions or deletions alone,
    and the share of steps in which they agree with the edited text gives the
    chance that a sample finds them.  Samples have as many positions as RECALL
    allows, since larger ones let fewer chance matches through.  ``None`` where
    MOST_WALKS walks are too few.
    """
    rng = np.random.default_rng(size)
    items, passages = rng.integers(1, 1 << 63, (100, size), dtype=np.uint64), []
    for kind in ("substitute", "insert", "delete"):
        for item in items:
            at = np.sort(rng.choice(size, edits, replace=False))
            other = rng.integers(1, 1 << 63, size, dtype=np.uint64)
            words = np.delete(item, at) if kind != "insert" else np.insert(item, at, other[:edits])
            if kind == "substitute":
                words = item.copy()
                words[at] = other[:edits]
            passages.append(np.append(words, other)[:size])
    alike = np.empty((MOST_WALKS, 3, len(items)))
    for walk in range(MOST_WALKS):
        both = embed(np.concatenate([items, passages]), walk)
        alike[walk] = (both[:, len(items):].reshape(-1, 3, len(items)) == both[:, None, :len(items)]).mean(axis=0)
    for positions in (4, 3, 2, 1):
        missed = np.cumprod((1 - alike ** positions) ** SAMPLES, axis=0).mean(axis=2).max(axis=1)
        enough = np.flatnonzero(missed <= 1 - RECALL)
        if len(enough):
            return Sampling(positions, int(enough[0]) + 1)
    return None


def _candidates(windows: np.ndarray, window_of: np.ndarray, items: np.ndarray, item_of: np.ndarray, sampling: Sampling | None) -> np.ndarray:
    """Which pairs of a window and an item agree in all positions of a sample."""
    left = np.arange(len(window_of))
    if sampling is None:
        return left
    rng = np.random.default_rng(windows.shape[1])
    for walk in range(sampling.walks):
        drawn = rng.integers(0, 2 * windows.shape[1], (sampling.positions, SAMPLES))
        here, of_window = np.unique(window_of[left], return_inverse=True)
        wanted, of_item = np.unique(item_of[left], return_inverse=True)
        same = embed(windows[here], walk)[:, of_window] == embed(items[wanted], walk)[:, of_item]
        agreed = same[drawn[0]]
        for positions in drawn[1:]:
            agreed &= same[positions]
        left = left[~agreed.any(axis=0)]
        if not len(left):
            break
    return np.setdiff1d(np.arange(len(window_of)), left, assume_unique=True)


def _words_held(regions: np.ndarray, items: np.ndarray) -> np.ndarray:
    """For each row, how many of its item's words its region holds, or a few
    more: words are told apart by their lowest bits only."""
    slots = 1 << (8 * regions.shape[1]).bit_length()
    held = np.zeros((len(regions), slots), bool)
    np.put_along_axis(held, (regions & np.uint64(slots - 1)).astype(np.int64), True, axis=1)
    return np.take_along_axis(held, (items & np.uint64(slots - 1)).astype(np.int64), axis=1).sum(axis=1)


def edit_distances(regions: np.ndarray, items: np.ndarray) -> np.ndarray:
    """For each row, the fewest edited words between its item and any part of its region."""
    width = np.arange(regions.shape[1] + 1)
    costs = np.zeros((len(regions), len(width)), np.int64)
    for row in range(items.shape[1]):
        best = np.empty_like(costs)
        best[:, 0] = row + 1
        best[:, 1:] = np.minimum(costs[:, :-1] + (regions != items[:, row, None]), costs[:, 1:] + 1)
        costs = np.minimum.accumulate(best - width, axis=1) + width
    return costs.min(axis=1)


class Finder:
    """Looks for items in blocks of texts."""

    def __init__(self, items: list[Item]):
        self._items = items
        self._sizes = np.array([len(i.words) for i in items])
        self._runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        for length in {i.intact for i in items}:
            runs = [(n, _runs(i.words, length)) for n, i in enumerate(items) if i.intact == length]
            keys = np.concatenate([r for _, r in runs])
            order = np.argsort(keys)
            numbers = np.concatenate([np.full(len(r), n) for n, r in runs])[order]
            offsets = np.concatenate([np.arange(len(r)) for _, r in runs])[order]
            known = np.zeros(1 << 20, bool)
            known[keys & np.uint64((1 << 20) - 1)] = True
            self._runs[length] = (keys[order], numbers, offsets, known)

    def _windows(self, words: np.ndarray, text_of: np.ndarray) -> np.ndarray:
        """Distinct ``(item, first word)`` of windows around intact runs."""
        found = []
        for length, (keys, numbers, offsets, known) in self._runs.items():
            runs = _runs(words, length)
            places = np.flatnonzero(known[runs & np.uint64((1 << 20) - 1)])
            places = places[text_of[places] == text_of[places + length - 1]]
            low, high = (np.searchsorted(keys, runs[places], side=s) for s in ("left", "right"))
            times = high - low
            entry = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            found.append(np.stack([numbers[entry], np.repeat(places, times) - offsets[entry], np.repeat(text_of[places], times)], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def find(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``(text, item, edits, first word of the window)`` of the closest
        passage for each text and item."""
        text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        windows = self._windows(words, text_of)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        sizes = self._sizes[windows[:, 0]]
        for size in np.unique(sizes):
            alike = windows[sizes == size]
            edits = self._items[alike[0, 0]].edits
            sampling = self._sampling(int(size), edits)
            together = max(WINDOW_WORDS // int(size + 2 * edits), 1)
            for part in range(0, len(alike), together):
                numbers, starts, texts = alike[part:part + together].T
                places, window_of = np.unique(np.stack([starts, texts]), axis=1, return_inverse=True)
                known, item_of = np.unique(numbers, return_inverse=True)
                items = np.stack([self._items[n].words for n in known])
                windows_here = self._cut(words, first, places[1], places[0], int(size))
                near = _candidates(windows_here, window_of.ravel(), items, item_of, sampling)
                numbers, starts, texts, wanted = numbers[near], starts[near], texts[near], items[item_of[near]]
                regions = self._cut(words, first, texts, starts - edits, size + 2 * edits)
                likely = np.flatnonzero(_words_held(regions, wanted) >= size - edits)
                for at, cost in zip(likely, edit_distances(regions[likely], wanted[likely])):
                    if cost <= edits:
                        key, value = (int(texts[at]), int(numbers[at])), (int(cost), int(max(starts[at] - first[texts[at]], 0)))
                        best[key] = min(best.get(key, value), value)
        return [(text, item, *value) for (text, item), value in best.items()]

    @staticmethod
    def _sampling(size: int, edits: int) -> Sampling | None:
        """Sampling for the next larger of a few sizes, so that few are worked out."""
        if not edits:
            return Sampling(1, 1)  # only equal windows count, and these agree everywhere
        step = max(1 << (size.bit_length() - 3), 1)
        larger = -(-size // step) * step
        return sampling_for(larger, -(-edits * larger // size))

    @staticmethod
    def _cut(words: np.ndarray, first: np.ndarray, texts: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """Rows of ``width`` words from ``starts``, with 0 outside the row's text."""
        at = starts[:, None] + np.arange(width)
        inside = (at >= first[texts][:, None]) & (at < first[texts + 1][:, None])
        return np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text", percent: int = 80) -> DataFrame:
    """One row for each document and item of which it holds a passage:
    ``id``, ``item_id``, ``edits`` (edited words of the closest passage) and
    ``first_word`` (about where it starts, words counted from 0).

    A passage may have ``100 - percent`` edited words for each 100 words of the
    item.  Case and punctuation do not count.  Items that are null or without
    words are left out, and null or empty documents hold nothing.  Rows that
    repeat an id are searched one by one.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
    passes = -(-items.count() // ITEMS_PER_PASS)
    kind, item_kind = docs.schema[id_column].dataType, benchmark.schema[item_column].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("item_id", item_kind), T.StructField("edits", T.LongType()), T.StructField("first_word", T.LongType())])
    found = spark.createDataFrame([], schema)
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toPandas()
        known = []
        for name, text in zip(part.item_id, part.text):
            words, _ = words_of(next(text_blocks(pa.array([text], pa.string()))))
            if len(words):
                known.append(Item(name, words, len(words) * (100 - percent) // 100))
        if known:
            found = found.unionByName(_search(docs.select(id_column, text_column), known, schema))
    return found


def _search(texts: DataFrame, items: list[Item], schema: T.StructType) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(shared.value)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = finder.find(*words_of(block))
                rows = batch.column(0).slice(block.first, len(block.starts))
                yield pa.RecordBatch.from_arrays([
                    rows.take(pa.array([f[0] for f in found], pa.int64())), pa.array([shared.value[f[1]].id for f in found]).cast(item_type),
                    pa.array([f[2] for f in found], pa.int64()), pa.array([f[3] for f in found], pa.int64())], schema.names)

    item_type = pa.array([i.id for i in items]).type
    return texts.mapInArrow(run, schema)


def benchmark_passages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the table ``benchmark`` in the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).withColumnRenamed("id", "doc_id")
