"""Removes long byte strings that stand in more than one place of a corpus.

Every string of PASSAGE bytes has one anchor: the smallest hash among its
short substrings.  Equal strings have equal anchors, so only strings whose
anchor occurs twice can repeat, and they meet where texts are grouped by
anchor.  There a suffix order of all texts around the anchors is built column
by column: each round puts one more symbol in front of every text and updates
the Burrows-Wheeler transform and the common prefixes of neighbours.  A symbol
is a block of 16 bytes counted from the anchor.  Strings inside long common
prefixes are then compared byte by byte through their hashes.

The texts around a common anchor may be too many for one task.  They are told
apart by more of the bytes next to the anchor, half of what is left of a
string at a time, until few share an anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.llm.text_arrays import SpanHasher, text_blocks
from spark_ledger.operators.lookup import join_lookup
from spark_ledger.sources.scratch import Scratch

PASSAGE = 400
ANCHOR = 48
BLOCK = 16
#: Whole blocks in any PASSAGE bytes, however they lie.
COMMON_BLOCKS = (PASSAGE - BLOCK + 1) // BLOCK
#: Texts around anchors are ordered together up to about this many bytes; those of one anchor stay together.
COLLECTION_BYTES = 1 << 20
#: An anchor that stands in more places than this is common.
MOST_PLACES = 2048


def anchors(data: np.ndarray, hasher: SpanHasher, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring PASSAGE-byte strings of ``data[start:end]`` that
    share an anchor: its hash, the first string's offset, the number of
    strings, and the anchor's offset."""
    at = np.arange(start, end - ANCHOR + 1)
    hashes = hasher(at, at + ANCHOR)
    # Low bits hold the offset, so that the first of equal hashes is the smallest.
    low = np.uint64(len(hashes).bit_length())
    ranked = (hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64)
    width, count = PASSAGE - ANCHOR + 1, end - start - PASSAGE + 1
    grid = np.append(ranked, np.full(-len(hashes) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    before = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], before[width - 1:width - 1 + count])
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    where = (least[first] & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    return hashes[where], first, np.diff(np.append(first, count)), where


def suffix_order(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of many texts, each as the index of its first symbol,
    and the number of symbols each shares with the one before it.

    ``symbols`` are positive and stand text after text.  Empty suffixes come
    first, as the index behind their text.
    """
    ends = np.cumsum(lengths)
    begins = ends - lengths
    text_begin = np.append(np.repeat(begins, lengths), 0)
    column_of = np.repeat(ends, lengths) - np.arange(len(symbols))
    suffixes, common, begin = ends.copy(), np.zeros(len(ends), np.int32), begins.copy()
    for column in range(1, int(lengths.max(initial=0)) + 1):
        before = np.where(suffixes > begin, symbols[suffixes - 1], 0)
        before[(suffixes > begin) & (column_of[suffixes - 1] > column)] = 0
        known = np.flatnonzero(before)
        order = known[np.argsort(before[known], kind="stable")]
        shared = np.zeros(len(order), np.int32)
        same = np.flatnonzero(before[order[1:]] == before[order[:-1]])
        shared[same + 1] = 1 + _range_minima(common, order[same] + 1, order[same + 1] + 1)
        suffixes = np.concatenate([ends, suffixes[order] - 1])
        begin = np.concatenate([begins, text_begin[suffixes[len(ends):]]])
        common = np.concatenate([np.zeros(len(ends), np.int32), shared])
    return suffixes, common


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest value of each non-empty range ``low`` to ``high - 1``."""
    found = np.empty(len(low), values.dtype)
    levels = np.frexp(high - low)[1] - 1
    table = values
    for level in range(int(levels.max(initial=0)) + 1):
        if level:
            half = 1 << (level - 1)
            table = np.minimum(table[:-half], table[half:])
        of = np.flatnonzero(levels == level)
        found[of] = np.minimum(table[low[of]], table[high[of] - (1 << level)])
    return found


def repeated_strings(contexts: list[bytes], counts: np.ndarray, anchor_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the first ``counts[i]`` PASSAGE-byte strings of context i also
    stand elsewhere, as ``(context, offset)`` pairs.  Contexts that share a
    string must have their anchors at the same place in it."""
    data = np.frombuffer(b"".join(contexts), np.uint8)
    sizes = np.array([len(c) for c in contexts])
    opens = np.cumsum(sizes) - sizes
    skipped = anchor_at % BLOCK
    blocks = (sizes - skipped) // BLOCK
    text_of = np.repeat(np.arange(len(contexts)), blocks)
    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = opens[text_of] + skipped[text_of] + number * BLOCK
    hasher = SpanHasher(data)
    symbols = np.unique(hasher(starts, starts + BLOCK), return_inverse=True)[1] + 1
    suffixes, common = suffix_order(symbols, blocks)
    long = common >= COMMON_BLOCKS
    flagged = np.unique(suffixes[long | np.append(long[1:], False)])
    offsets = (starts[flagged] - opens[text_of[flagged]])[:, None] - np.arange(BLOCK)
    texts = np.repeat(text_of[flagged], BLOCK)
    offsets = offsets.ravel()
    valid = (offsets >= 0) & (offsets < counts[texts])
    texts, offsets = texts[valid], offsets[valid]
    at = opens[texts] + offsets
    _, which, times = np.unique(hasher(at, at + PASSAGE), return_inverse=True, return_counts=True)
    return texts[times[which] > 1], offsets[times[which] > 1]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            hasher = SpanHasher(block.data)
            rows = np.flatnonzero(block.ends - block.starts >= PASSAGE)
            found = [anchors(block.data, hasher, block.starts[r], block.ends[r]) for r in rows]
            if found:
                keys = batch.column(0).slice(block.first, len(block.starts)).take(pa.array(np.repeat(rows, [len(f[0]) for f in found])))
                hashes, first, count, at = (np.concatenate([f[k] for f in found]) for k in range(4))
                yield pa.RecordBatch.from_arrays([keys, pa.array(hashes.view(np.int64)), *[pa.array(c, pa.int32()) for c in (first, count, at)]],
                                                 ["key", "anchor", "first", "count", "at"])


_CONTEXT = ["anchor", "context_id"]


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each run of strings that share an anchor; ``lead`` is
    the anchor's offset in it."""
    for batch in batches:
        for row in range(len(batch)):
            text = batch.column(1)[row].as_py().encode()
            runs = batch.column(2)[row].values
            anchor, first, count, at = (runs.field(k).to_numpy() for k in range(4))
            yield pa.RecordBatch.from_arrays([
                pa.array([batch.column(0)[row].as_py()] * len(first), pa.binary()), pa.array(anchor), pa.array(first), pa.array(at - first), pa.array(count),
                pa.array([text[f:f + n + PASSAGE - 1] for f, n in zip(first, count)], pa.binary())],
                ["key", "anchor", "first", "lead", "count", "context"])


def _contexts_of(touched: DataFrame) -> DataFrame:
    return touched.mapInArrow(_contexts, "key binary, anchor bigint, first int, lead int, count int, context binary").withColumn(
        "context_id", F.xxhash64("lead", "count", "context"))


def _covered_in(table: pa.Table) -> pa.RecordBatch:
    """Byte ranges of each distinct context that repeated strings cover."""
    count, lead, copies = (table.column(c).to_numpy() for c in ("count", "lead", "copies"))
    texts, offsets = repeated_strings(table.column("context").to_pylist(), count, lead)
    single = copies[texts] == 1
    order = np.lexsort((offsets[single], texts[single]))
    texts, offsets = texts[single][order], offsets[single][order]
    opens = np.flatnonzero(np.append(len(texts) > 0, (np.diff(texts) != 0) | (np.diff(offsets) > 1)))
    closes = np.append(opens[1:], len(texts))[:len(opens)] - 1
    copied = np.flatnonzero(copies > 1)  # every string of these repeats
    rows = table.select(_CONTEXT).take(pa.array(np.concatenate([texts[opens], copied]))).combine_chunks()
    low = np.concatenate([offsets[opens], np.zeros(len(copied), np.int64)])
    high = np.concatenate([offsets[closes] + PASSAGE, count[copied] + PASSAGE - 1])
    columns = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in rows.columns]
    return pa.RecordBatch.from_arrays([*columns, pa.array(low, pa.int64()), pa.array(high, pa.int64())], [*_CONTEXT, "low", "high"])


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies ``_covered_in`` to collections of whole anchors; rows come sorted by anchor."""
    rest: list[pa.Table] = []
    for batch in batches:
        table = pa.concat_tables([*rest, pa.Table.from_batches([batch])])
        sizes = np.append(0, np.cumsum(table.column("count").to_numpy().astype(np.int64) + PASSAGE - 1))
        done = 0
        for border in np.flatnonzero(np.diff(table.column("anchor").to_numpy())) + 1:
            if sizes[border] - sizes[done] >= COLLECTION_BYTES:
                yield _covered_in(table.slice(done, border - done))
                done = border
        rest = [table.slice(done)]
    if rest and len(rest[0]):
        yield _covered_in(rest[0])


def _covered_together(contexts: DataFrame) -> DataFrame:
    return contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _covered, "anchor bigint, context_id bigint, low bigint, high bigint")


def _halves(contexts: DataFrame, width: int, more: int) -> DataFrame:
    """Each context as up to two smaller ones whose strings share more bytes.

    All strings of an anchor share ``width`` bytes.  Those with ``more`` bytes
    behind these are told apart by them, all others by ``more`` bytes in
    front.  The shared bytes become the new anchor; ``whole`` names the context
    and ``offset`` the place in it.
    """
    lead, count = F.col("lead"), F.col("count")
    border = F.greatest(lead - (PASSAGE - width - more), F.lit(0))
    behind, front = (
        contexts.where(low < high).select(
            F.struct(*_CONTEXT).alias("whole"), low.alias("offset"), "copies",
            F.xxhash64("anchor", F.lit(side), F.substring("context", shared + 1, F.lit(width + more))).alias("anchor"),
            (shared - low).alias("lead"), (high - low).alias("count"),
            F.substring("context", low + 1, high - low + PASSAGE - 1).alias("context"))
        for side, (low, high, shared) in enumerate([(border, count, lead), (F.lit(0), F.least(border, count), lead - more)]))
    return behind.unionByName(front).withColumn("context_id", F.xxhash64("lead", "count", "context"))


def _covered_around_common(contexts: DataFrame, scratch: Scratch, width: int = ANCHOR) -> DataFrame:
    """What ``_covered`` finds, for any number of contexts of one anchor.

    Contexts are halved until few of them share an anchor.  Halves that are
    equal go on as one, and those that stand alone end there, so a step has at
    most two rows for each context.  Strings of one context overlap, so those
    that repeat cover one range.
    """
    more = (PASSAGE - width + 1) // 2
    halves = _halves(contexts, width, more)
    distinct = scratch.save(halves.groupBy(*_CONTEXT, "lead", "count", "context").agg(F.sum("copies").alias("copies")))
    sizes = distinct.groupBy("anchor").agg(F.count("*").alias("contexts"), F.sum("copies").alias("places")).where("places > 1")
    sized = join_lookup(distinct, sizes.select("anchor", "contexts", (F.col("contexts") > MOST_PLACES).alias("common")), ["anchor"], "contexts")
    common = scratch.save(sized.where("common").drop("common"))
    covered, used = _covered_together(sized.where("not common").drop("common")), [distinct, common]
    if not common.isEmpty():
        used.append(_covered_around_common(common, scratch, width + more))
        covered = covered.unionByName(used[-1])
    ranges = covered.groupBy(*_CONTEXT).agg(F.min("low").alias("low"), F.max("high").alias("high"))
    found = scratch.save(halves.select("whole", "offset", *_CONTEXT).join(ranges, _CONTEXT).groupBy("whole").agg(
        F.min(F.col("offset") + F.col("low")).alias("low"), F.max(F.col("offset") + F.col("high")).alias("high")).select("whole.*", "low", "high"))
    scratch.drop(*used)
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removals, spans, texts, digests = [], [], [], [], []
        for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data, kept, done, removed, runs = text.encode(), [], 0, 0, 0
            for low, high in sorted((r["low"], r["high"]) for r in ranges or []):
                if low > done or not runs:
                    kept.append(data[done:low])
                    runs += 1
                removed += high - max(low, done) if high > done else 0
                done = max(done, high)
            left = b"".join([*kept, data[done:]]) if runs else data
            sizes.append(len(data))
            removals.append(removed)
            spans.append(runs)
            texts.append(left.decode(errors="ignore") if runs else text)
            digests.append(hashlib.sha256(left).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in (sizes, removals, spans)], pa.array(digests, pa.string()),
                                          pa.array(texts, pa.string())], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of each text without the bytes of repeated strings.

    Removes each byte that is covered by PASSAGE bytes which also start
    elsewhere, in the same text or another.  Returns one row per input row:
    ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` of the bytes that stay, and these as ``kept_text``, without
    characters that were cut in part.

    Null texts count as empty.  Rows with equal texts are copies of each
    other, whatever their ids.
    """
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    text = F.coalesce(text_column, F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("key"))
    found = scratch.save(texts.select("key", "text").mapInArrow(_anchor_rows, "key binary, anchor bigint, first int, count int, at int"))
    place = F.xxhash64("key", "first")
    shared = found.groupBy("anchor").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.count("*").alias("places")).where("low != high")
    repeated = join_lookup(found, shared.select("anchor", "places", (F.col("places") > MOST_PLACES).alias("common")), ["anchor"], "places")
    runs = repeated.where(F.col("common").isNotNull()).groupBy("key").agg(
        F.collect_set(F.struct("anchor", "first", "count", "at", "common")).alias("runs"))
    distinct = texts.groupBy("key").agg(F.first("text").alias("text"))
    touched = scratch.save(distinct.join(runs, "key").select("key", "text", "runs"))
    contexts = _contexts_of(touched)
    rare, common = (
        _contexts_of(touched.withColumn("runs", F.filter("runs", lambda r: r["common"] == kind)).where(F.size("runs") > 0))
        .groupBy(*_CONTEXT, "lead", "count", "context").agg(F.count("*").alias("copies")) for kind in (False, True))
    common = scratch.save(common)
    covered_around_common = _covered_around_common(common, scratch)
    covered = _covered_together(rare).unionByName(covered_around_common)
    span = lambda low, high: F.struct(low.alias("low"), high.alias("high"))
    ranges = contexts.select("key", "first", *_CONTEXT).join(covered, _CONTEXT).groupBy("key").agg(
        F.collect_list(span(F.col("first") + F.col("low"), F.col("first") + F.col("high"))).alias("ranges"))
    sizes = texts.groupBy("key").agg(F.count("*").alias("copies"), F.first(F.octet_length("text")).cast("long").alias("size"))
    whole = (F.col("copies") > 1) & (F.col("size") >= PASSAGE)
    removed = scratch.save(sizes.join(ranges, "key", "left").select(
        "key", "copies", F.when(whole, F.array(span(F.lit(0).cast("long"), F.col("size")))).otherwise(F.col("ranges")).alias("ranges"))
        .where("ranges is not null"))
    scratch.drop(found, touched, common, covered_around_common)
    id_type = texts.schema["id"].dataType.simpleString()
    return join_lookup(texts, removed, ["key"], "copies").select("id", "text", "ranges").mapInArrow(
        _cut, f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text string")


def repeated_passages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of the table ``documents``."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
