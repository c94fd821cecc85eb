"""Near-duplicate documents: MinHash bands find candidates, odd sketches weed
them out, and full shingle sets confirm the rest.

Each document keeps ``BANDS * BAND_ROWS`` MinHash samples.  Bands of five
samples put two documents of similarity 0.8 into a common bucket with a
probability above 0.99999.  The same samples are folded into an odd sketch: a
small bitmap in which each sample flips one bit, so that the bits in which two
sketches differ tell how many samples differ.  A second bitmap holds the parity
of the whole set; two of them never differ in more bits than their sets do in
shingles, which rules out most pairs of short texts just below the bound.
Comparing bitmaps is far cheaper than comparing sets, and only pairs that pass
both tests are confirmed on their whole sets.

Large groups of copies need no quadratic work.  Documents with equal sets are
one node from the start.  In each bucket every member is first compared with a
leader, where the leaders of different bands differ; what that links becomes
one component, and only members of different components of one bucket are then
compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.llm.text_arrays import LOWER, Block, SpanHasher, byte_class, mix, text_blocks, word_spans
from spark_ledger.operators.components import connected_components
from spark_ledger.operators.lookup import join_lookup
from spark_ledger.sources.scratch import Scratch

BANDS = 32
BAND_ROWS = 5
SKETCH_WORDS = 4  # of 64 bits
PARITY_WORDS = 8
#: Two sketches of documents at the similarity bound differ in about 42 bits, give or take 9.
MOST_SKETCH_BITS = 80
#: Leaders of a bucket are chosen in this many ways.
LEADER_ORDERS = 8

WORD = byte_class(" \t\n\v\f\r")
_SAMPLES = np.random.default_rng(7).integers(1, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)


def shingle_sets(block: Block, words: int) -> list[np.ndarray]:
    """For each text its distinct runs of ``words`` words as sorted 64-bit
    hashes.  A text with fewer words has one run, its whole word sequence; a
    text without words has none."""
    data = LOWER[block.data]
    starts, ends, first = word_spans(block, WORD)
    hashes = SpanHasher(data)(starts, ends)
    runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for k in range(words):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + len(runs)]
    runs = mix(runs)
    sets = []
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= words:
            sets.append(np.unique(runs[lo:hi - words + 1]))
        else:
            short = np.full(min(hi - lo, 1), hi - lo, np.uint64)
            for h in hashes[lo:hi]:
                short = mix(short * np.uint64(3) + h)
            sets.append(short)
    return sets


def _signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketch of each non-empty set."""
    bounds = np.cumsum([0] + [len(s) for s in sets[:-1]])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    scaled = np.empty_like(values)
    samples = np.empty((len(sets), len(_SAMPLES)), np.uint64)
    for k, factor in enumerate(_SAMPLES):
        np.multiply(values, factor, out=scaled)
        samples[:, k] = np.minimum.reduceat(scaled, bounds)
    samples = mix(samples + (np.arange(len(_SAMPLES), dtype=np.uint64) << np.uint64(32)))
    keys = np.zeros((len(sets), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys * np.uint64(3) + samples[:, k::BAND_ROWS])
    sketch = np.zeros((len(sets), SKETCH_WORDS), np.uint64)
    rows = np.arange(len(sets))
    places = samples % np.uint64(64 * SKETCH_WORDS)
    for k in range(len(_SAMPLES)):
        sketch[rows, (places[:, k] >> np.uint64(6)).astype(np.int64)] ^= np.uint64(1) << (places[:, k] & np.uint64(63))
    return keys.view(np.int64), sketch.view(np.int64)


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set a bitmap in which each member has flipped one bit."""
    width = 64 * PARITY_WORDS
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    places = rows * width + (np.concatenate(sets) % np.uint64(width)).astype(np.int64)
    odd = np.bincount(places, minlength=len(sets) * width).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(len(sets), PARITY_WORDS)


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), pa.array(values.ravel()))


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = shingle_sets(block, words)
                filled = [i for i, s in enumerate(sets) if len(s)]
                keys = np.zeros((len(sets), BANDS), np.int64)
                sketch = np.zeros((len(sets), SKETCH_WORDS), np.int64)
                if filled:
                    keys[filled], sketch[filled] = _signatures([sets[i] for i in filled])
                parities = _parities(sets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], np.uint64).view(np.int64)),
                    _lists(keys),
                    *[pa.array(np.ascontiguousarray(sketch[:, k])) for k in range(SKETCH_WORDS)],
                    *[pa.array(np.ascontiguousarray(parities[:, k])) for k in range(PARITY_WORDS)],
                ], ["id", "n_shingles", "set_sum", "set_xor", "bands", *_SKETCH, *_PARITY])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = shingle_sets(block, words)
                bounds = np.cumsum([0] + [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(sets)),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(sets).view(np.int64))),
                ], ["id", "shingles"])
    return run


_SKETCH = [f"sketch{k}" for k in range(SKETCH_WORDS)]
_PARITY = [f"parity{k}" for k in range(PARITY_WORDS)]
_SET_KEY = ["n_shingles", "set_sum", "set_xor"]


def _alike(left: str, right: str, percent: int) -> Column:
    """Whether two documents may be similar enough, by their bitmaps."""
    apart = lambda columns: sum((F.bit_count(F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}"))) for c in columns), F.lit(0))
    both = F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")
    return (apart(_PARITY) * (100 + percent) <= both * (100 - percent)) & (apart(_SKETCH) <= MOST_SKETCH_BITS)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs ``(a, b)`` whose whole shingle sets are similar enough."""
    shared = F.size(F.array_intersect("x.shingles", "y.shingles"))
    linked = (pairs.join(sets.alias("y"), F.col("b") == F.col("y.id"))
              .join(sets.alias("x"), F.col("a") == F.col("x.id"))
              .select("a", "b", shared.alias("shared"), (F.size("x.shingles") + F.size("y.shingles")).alias("both")))
    return scratch.save(linked.where(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared"))).select("a", "b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets overlap by ``percent`` or more.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case; a document's set holds its distinct runs of ``words`` words.
    Returns one row per input row: ``id``, ``n_shingles`` and ``component_id``,
    the smallest id that can be reached over links.

    Texts that are null, empty or blank have no shingles and link with
    nothing.  Ids may be null or repeated, as texts are linked by their own
    keys: each row gets the group of its own text.  A null id stays null, and
    so does the group of texts that all have none.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    doc, text = F.col(id_column).alias("doc"), F.col(text_column).alias("text")
    texts = docs.select(F.xxhash64(doc, text).alias("id"), text)
    kind = docs.select(doc).schema["doc"].dataType.simpleString()
    named = docs.select(F.struct(F.xxhash64(doc, text).alias("id"), doc).alias("id"), text)
    stored = scratch.save(named.mapInArrow(_describe(words), (
        f"id struct<id: bigint, doc: {kind}>, n_shingles bigint, set_sum bigint, set_xor bigint, bands array<bigint>, "
        + ", ".join(f"{c} bigint" for c in _SKETCH + _PARITY))))
    described = stored.select("id.id", "id.doc", *_SET_KEY, "bands", *_SKETCH, *_PARITY)
    rows = described.select("id", "doc", *_SET_KEY)
    classes = scratch.save(rows.where("n_shingles > 0").groupBy(*_SET_KEY).agg(F.min("id").alias("node"), F.min("doc").alias("least")))
    nodes = scratch.save(described.where("n_shingles > 0").withColumnRenamed("id", "node").join(
        classes, ["node", *_SET_KEY], "left_semi").select("node", "n_shingles", "bands", *_SKETCH, *_PARITY).dropDuplicates(["node"]))

    banded = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    rank = F.struct(F.xxhash64("node", F.col("band") % LEADER_ORDERS).alias("rank"), F.col("node").alias("node"))
    buckets = banded.groupBy("band", "key").agg(F.min(rank).alias("leader"), F.count("*").alias("members")).where("members > 1")
    members = scratch.save(banded.join(buckets, ["band", "key"]).select(
        "band", "key", "node", "members", F.col("leader.node").alias("leader")))
    sketches = nodes.select("node", "n_shingles", *_SKETCH, *_PARITY)

    pairs = members.where("node != leader").select(
        F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    pairs = scratch.save(pairs.join(sketches.alias("y"), F.col("b") == F.col("y.node"))
                         .join(sketches.alias("x"), (F.col("a") == F.col("x.node")) & _alike("x", "y", percent)).select("a", "b"))
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(
        members.where("members > 2").select(F.col("node").alias("id"))).distinct()
    sets = scratch.save(texts.join(needed, "id", "left_semi").mapInArrow(_sets(words), "id bigint, shingles array<bigint>"))
    led = _confirm(pairs, sets, percent, scratch)
    grouped = scratch.save(connected_components(led, scratch))

    placed = (members.where("members > 2").join(grouped, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    placed = scratch.save(placed.where("node != leader").join(mixed, ["band", "key"], "left_semi").join(sketches, "node"))
    rest = placed.alias("x").join(placed.alias("y"), (
        (F.col("x.band") == F.col("y.band")) & (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node"))
        & (F.col("x.component") != F.col("y.component")) & _alike("x", "y", percent)))
    across = _confirm(rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), sets, percent, scratch)
    joined = led.unionByName(across)
    components = scratch.save(connected_components(joined, scratch))

    labelled = classes.join(components, "node", "left").select(*_SET_KEY, "least", F.coalesce("component", "node").alias("component"))
    smallest = labelled.groupBy("component").agg(F.count("*").alias("classes"), F.min("least").alias("component_id"))
    labelled = join_lookup(labelled.drop("least"), smallest, ["component"], "classes")
    result = scratch.save(rows.join(labelled, _SET_KEY, "left").select(
        F.col("doc").alias("id"), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id")))
    scratch.drop(stored, classes, nodes, members, pairs, sets, led, grouped, placed, across, components)
    return result


def near_duplicates_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents`` on runs of four words;
    ``kept`` marks the one document of each group that stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = near_duplicates(docs, words=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
