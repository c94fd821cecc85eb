"""Phrases whose words stand together more often than apart.

Phrases are counted in weighted acyclic automata.  A task sorts the word
sequences of its texts and builds one automaton from them for each range of
prefixes; the automata of a range are then united, which adds up their weights.
Counting goes from words to pairs to longer phrases, and a longer phrase is
followed only while its pairs are frequent, as no phrase occurs more often than
its parts.  Candidates finally look up the weights of their parts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_ledger.llm.text_arrays import LOWER, Block, SpanHasher, byte_class, mix, text_blocks, word_spans
from spark_ledger.operators.lookup import join_lookup
from spark_ledger.sources.scratch import Scratch

LONGEST = 4
LEAST_COUNT = 30
#: A candidate is dropped where a longer one around it has this share of its count, in percent.
INSIDE_PERCENT = 80
#: Words of texts that a task counts before it passes automata on.
SHARD_WORDS = 1 << 20
#: Sequences of one prefix range that are gathered before equal ones are added up.
UNION_PATHS = 1 << 21
#: Bits of the filter that tells which words or pairs are frequent.  It never misses one; too few bits only cost time.
FILTER_BITS = 1 << 26
_BITMAP = 1 << 15

_SEPARATORS = ".,;:!?\n\x0b\x0c\r"
_IN_WORD = byte_class(" \t" + _SEPARATORS)
_SEPARATES = ~byte_class(_SEPARATORS)


def _path_hash(columns: Sequence[np.ndarray]) -> np.ndarray:
    value = mix(columns[0])
    for column in columns[1:]:
        value = mix(value * np.uint64(3) + column)
    return value


def _passes(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(FILTER_BITS - 1)
    return (frequent[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


@dataclass(frozen=True)
class Automaton:
    """Word sequences with counts.  Sequences next to each other share the
    states of their common beginning, so each column holds only the words of
    its own states; 0 stands for no word."""

    opened: tuple[np.ndarray, ...]
    words: tuple[np.ndarray, ...]
    counts: np.ndarray

    @staticmethod
    def build(columns: Sequence[np.ndarray], counts: np.ndarray) -> Automaton:
        new = np.zeros(len(counts), bool)
        new[:1] = True
        opened, words = [], []
        for column in columns:
            new = new.copy()
            new[1:] |= column[1:] != column[:-1]
            opened.append(new)
            words.append(column[new])
        return Automaton(tuple(opened), tuple(words), counts)

    def columns(self) -> list[np.ndarray]:
        return [words[np.cumsum(new) - 1] for new, words in zip(self.opened, self.words)]

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.counts), *map(len, self.words)], np.int64)
        return b"".join([sizes.tobytes(), self.counts.tobytes(), *(w.tobytes() for w in self.words), *(np.packbits(o).tobytes() for o in self.opened)])

    @staticmethod
    def from_bytes(data: bytes, width: int) -> Automaton:
        size, *states = np.frombuffer(data, np.int64, width + 1).tolist()
        at = 8 * (width + 1)
        counts = np.frombuffer(data, np.int64, size, at)
        at += 8 * size
        words, opened = [], []
        for n in states:
            words.append(np.frombuffer(data, np.uint64, n, at))
            at += 8 * n
        packed = -(-size // 8)
        for k in range(width):
            opened.append(np.unpackbits(np.frombuffer(data, np.uint8, packed, at + k * packed), count=size).view(bool))
        return Automaton(tuple(opened), tuple(words), counts)


def _add_equal(columns: Sequence[np.ndarray], counts: np.ndarray, order: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Sorts sequences and adds up the counts of equal neighbours; also returns where each sum starts."""
    columns = [column[order] for column in columns]
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    starts = np.flatnonzero(new)
    return columns, np.add.reduceat(counts[order], starts) if len(starts) else counts[:0], starts


def _text_words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of a block, whether each stands in
    one piece with the word before it, and each text's first word."""
    starts, ends, first = word_spans(block, _IN_WORD)
    pieces = np.cumsum(_SEPARATES[block.data])
    joined = np.zeros(len(starts), bool)
    joined[1:] = pieces[starts[1:]] == pieces[starts[:-1]]
    joined[first[:-1][first[:-1] < len(starts)]] = False
    return starts, ends, SpanHasher(block.data)(starts, ends), joined, first


def _lowered(column: pa.Array) -> Iterator[Block]:
    for block in text_blocks(column):
        yield Block(block.first, LOWER[block.data], block.starts, block.ends)


def _count_words(docs: DataFrame) -> DataFrame:
    """Rows ``(lang, symbol, word, n)``; a symbol is the 64-bit hash of a word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for block in _lowered(batch.column(1)):
                starts, ends, symbols, _, first = _text_words(block)
                names = langs[block.first:block.first + len(block.starts)]
                codes = {name: k for k, name in enumerate(dict.fromkeys(names))}
                of_word = np.repeat(np.array([codes[name] for name in names], np.int64), np.diff(first))
                for lang, code in codes.items():
                    here = np.flatnonzero(of_word == code)
                    found, at, n = np.unique(symbols[here], return_index=True, return_counts=True)
                    at, data = here[at], block.data
                    words = [data[s:e].tobytes().decode() for s, e in zip(starts[at].tolist(), ends[at].tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(found.view(np.int64)), pa.array(words, pa.string()), pa.array(n)],
                                                     ["lang", "symbol", "word", "n"])

    return docs.mapInArrow(count, "lang string, symbol long, word string, n long").groupBy("lang", "symbol").agg(
        F.min("word").alias("word"), F.sum("n").alias("n"))


def _sequences(words: np.ndarray, joined: np.ndarray, longest: int, frequent: np.ndarray) -> list[np.ndarray]:
    """Pairs of frequent words, or sequences of three and four words whose pairs are frequent."""
    linked = joined.copy()
    if longest == 2:
        known = _passes(frequent, words)
        linked[1:] &= known[1:] & known[:-1]
        at = np.flatnonzero(linked[1:])
        return [words[at], words[at + 1]]
    linked[1:] &= _passes(frequent, _path_hash([words[:-1], words[1:]]))
    at = np.flatnonzero(linked[1:-1] & linked[2:])
    last = np.minimum(at + 3, len(words) - 1)
    return [words[at], words[at + 1], words[at + 2], np.where(linked[last] & (at + 3 < len(words)), words[last], np.uint64(0))]


def _count_phrases(docs: DataFrame, longest: int, frequent: np.ndarray, least: int, ranges: int) -> DataFrame:
    """Rows ``(lang, words, n, hash)`` of phrases that occur ``least`` times: the
    pairs for ``longest`` 2, those of three and four words for 4.

    A range holds all sequences of the same words but the last, so the
    followers of even the most frequent word or phrase are no more than there
    are words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def build(pending: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
        for lang, parts in pending.items():
            columns = _sequences(np.concatenate([w for w, _ in parts]), np.concatenate([j for _, j in parts]), longest, shared.value)
            beginning = _path_hash(columns[:-1])
            order = np.argsort((beginning & ~np.uint64(0xFFFF)) | (mix(columns[-1]) >> np.uint64(48)))
            columns, counts, starts = _add_equal(columns, np.ones(len(order), np.int64), order)
            columns = [column[starts] for column in columns]
            place = (beginning[order][starts] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            cuts = np.flatnonzero(np.diff(place, prepend=np.uint64(ranges)))
            automata = [Automaton.build([c[lo:hi] for c in columns], counts[lo:hi]).to_bytes() for lo, hi in zip(cuts, np.append(cuts[1:], len(place)))]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cuts), pa.string()), pa.array(place[cuts].astype(np.int32)), pa.array(automata, pa.binary())],
                                             ["lang", "part", "automaton"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, held = {}, 0
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for block in _lowered(batch.column(1)):
                _, _, words, joined, first = _text_words(block)
                names = langs[block.first:block.first + len(block.starts)]
                for lang in dict.fromkeys(names):
                    here = np.repeat(np.array([name == lang for name in names]), np.diff(first))
                    pending.setdefault(lang, []).append((words[here], joined[here]))
                held += len(words)
                if held >= SHARD_WORDS:
                    yield from build(pending)
                    pending, held = {}, 0
        yield from build(pending)

    def frequent_paths(lang: str, columns: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
        found, sums, hashes = [], [], []
        for depth in range(2 if longest == 2 else 3, longest + 1):
            there = columns[depth - 1] != 0
            columns, counts = [c[there] for c in columns], counts[there]
            beginnings = _path_hash(columns[:depth])
            order = np.argsort(beginnings, kind="stable")
            ordered, total, starts = _add_equal(columns[:depth], counts, order)
            often = total >= least
            at = starts[often]
            found += np.stack([c[at] for c in ordered], axis=1).view(np.int64).tolist()
            sums.append(total[often])
            hashes.append(beginnings[order][at])
            left = order[np.repeat(often, np.diff(np.append(starts, len(order))))]
            columns, counts = [c[left] for c in columns], counts[left]
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.list_(pa.int64())), pa.array(np.concatenate(sums)),
                                           pa.array(np.concatenate(hashes).view(np.int64))], ["lang", "words", "n", "hash"])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, gathered, held = None, [], 0

        def union() -> tuple[list[np.ndarray], np.ndarray]:
            columns = [np.concatenate(c) for c in zip(*(a.columns() for a in gathered))]
            columns, counts, starts = _add_equal(columns, np.concatenate([a.counts for a in gathered]), np.argsort(_path_hash(columns)))
            return [c[starts] for c in columns], counts

        for batch in batches:
            for lang, part, data in zip(*(batch.column(k) for k in range(3))):
                following = (lang.as_py(), part.as_py())
                if following != place:
                    if place:
                        yield frequent_paths(place[0], *union())
                    place, gathered, held = following, [], 0
                gathered.append(Automaton.from_bytes(data.as_py(), longest))
                held += len(gathered[-1].counts)
                if held >= UNION_PATHS:
                    gathered = [Automaton.build(*union())]
                    held = len(gathered[0].counts) // 2
        if place:
            yield frequent_paths(place[0], *union())

    return docs.mapInArrow(shards, "lang string, part int, automaton binary").repartition("lang", "part").sortWithinPartitions(
        "lang", "part").mapInArrow(unite, "lang string, words array<long>, n long, hash long")


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits with one set for each ``hash``."""
    place = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    parts = hashes.groupBy(F.floor(place / _BITMAP).alias("part")).agg(F.bitmap_construct_agg(place % _BITMAP).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, found in parts.collect():
        bits[part * _BITMAP // 8:(part + 1) * _BITMAP // 8] = np.frombuffer(found, np.uint8)
    return bits


def _inner_phrases(words: Column) -> Column:
    """All shorter phrases of two words or more within a phrase."""
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size(words) - n + 1), lambda start: F.slice(words, start, n))))


def _score(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """Adds ``score``, ``l`` and ``r`` of the cut at which a phrase holds together least."""
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, F.size("words")).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        # Of each length at most n / LEAST_COUNT candidates start or end with a part that occurs n times.
        cut = join_lookup(cut, parts.select("lang", F.col("words").alias(part), F.col("n").alias(count), F.floor(F.col("n") / 10).alias("asked")),
                          ["lang", part], "asked")
    score = F.expr("(cast(2000000 as decimal(38,0)) * a) div (cast(l as decimal(38,0)) + r)")
    return cut.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "words", "a", "cut.score", "cut.l", "cut.r")


def mine_collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", top: int = 2000, least: int = LEAST_COUNT,
                      ranges: int | None = None) -> DataFrame:
    """The ``top`` phrases of each language, as ``lang, rank, phrase, a, l, r, n, score``.

    Words are runs of anything but spaces and tabs, in lower case for A-Z; a
    phrase has two to four and crosses no line end and none of ``.,;:!?``.  It
    occurs ``a`` times, at least ``least``, its parts before and after a cut
    ``l`` and ``r`` times, and its language has ``n`` words.  The score is the
    least of ``2000000 * a / (l + r)`` over all cuts, rounded down.  Phrases
    that mostly stand inside one longer phrase are left out.  Equal scores are
    ordered by ``a``, largest first, then by phrase.

    A null language counts as ``und``, a null text as empty; repeated rows count
    each time, and other columns are ignored.  Words are told apart by 64-bit
    hashes.  ``ranges`` is the number of prefix ranges of each language, four
    for each shuffle partition by default.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = scratch.save(_count_words(texts))
    common = words.where(F.col("n") >= least)
    pairs = scratch.save(_count_phrases(texts, 2, _filter(common.select(F.col("symbol").alias("hash"))), least, ranges))
    longer = scratch.save(_count_phrases(texts, LONGEST, _filter(pairs), least, ranges))
    phrases = pairs.unionByName(longer).select("lang", "words", F.col("n").alias("a"))
    parts = common.select("lang", F.array("symbol").alias("words"), "n").unionByName(pairs.unionByName(longer).drop("hash"))
    around = longer.select("lang", F.explode(_inner_phrases(F.col("words"))).alias("words"), "n").groupBy("lang", "words").agg(F.max("n").alias("around"))
    alone = _score(phrases, parts).join(around, ["lang", "words"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < INSIDE_PERCENT * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = alone.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top)
    spelled = join_lookup(leading.select("lang", "words", "a", "l", "r", "score", F.posexplode("words").alias("at", "symbol")),
                          common.select("lang", "symbol", "word", F.floor(F.col("n") / 10).alias("asked")), ["lang", "symbol"], "asked")
    written = spelled.groupBy("lang", "words", "a", "l", "r", "score").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    return written.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top).join(
        words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))


def collocations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of each language in the table ``documents``."""
    return mine_collocations(spark.read.parquet(f"{tables_dir}/documents.parquet").select("lang", "text"))
