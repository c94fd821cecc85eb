"""Finds and masks personal data and secrets in texts.

Emails, IP addresses, payment cards and phone numbers have fixed formats and
are found by pattern.  Passwords, tokens and access keys have none; a
linear-chain conditional random field finds them by the shapes of words and
their neighbours.  It is trained on a small labelled table and decoded by
Viterbi over whole batches of texts.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_ledger.llm.text_arrays import Block, byte_class, text_blocks, word_spans

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

_MAILBOX = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit fits the others."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Places of email addresses.  Each is sought from its @ sign to both
    sides, so a long run of letters is read once and not from each letter."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_MAILBOX))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` of the fixed formats, by kind, then start."""
    found = []
    found += [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if len(m[0]) > 15 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


# Word shapes: a word is described by its length and by how many of its bytes are digits, capitals, small letters and
# signs, each in steps, and by whether it holds an equals sign or colon.
_STEPS = {"length": (4, 8, 12, 16, 24, 33), "digit": (1, 3, 6), "capital": (1, 2, 5), "small": (1, 3, 8), "sign": (1, 3)}
_SIZES = [len(s) + 1 for s in _STEPS.values()] + [2]
SHAPES = int(np.prod(_SIZES))
_PARTS = np.array(np.unravel_index(np.arange(SHAPES), _SIZES)).T
_OFFSETS = np.cumsum([0, *_SIZES[:-1]])
_SHAPE_FEATURES = np.zeros((SHAPES, sum(_SIZES)))
for _part in range(len(_SIZES)):
    _SHAPE_FEATURES[np.arange(SHAPES), _OFFSETS[_part] + _PARTS[:, _part]] = 1
_MIXED = (_PARTS[:, 1] > 0) & ((_PARTS[:, 2] > 1) | (_PARTS[:, 3] > 0))
_SHAPE_FEATURES = np.column_stack([_SHAPE_FEATURES, _MIXED & (_PARTS[:, 0] > 2), _MIXED & (_PARTS[:, 0] > 3) & (_PARTS[:, 1] > 1)])

_WORD = byte_class(" \t\n\v\f\r")
_IS = {"digit": np.isin(np.arange(256), np.arange(48, 58)), "capital": np.isin(np.arange(256), np.arange(65, 91)),
       "small": np.isin(np.arange(256), [*range(97, 123), *range(128, 256)]), "assign": np.isin(np.arange(256), [58, 61])}


def word_shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The shape number of each word."""
    counts = {}
    for kind, table in _IS.items():
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(table[data], out=sums[1:])
        counts[kind] = sums[ends] - sums[starts]
    counts["length"] = ends - starts
    counts["sign"] = counts["length"] - counts["digit"] - counts["capital"] - counts["small"]
    shape = np.zeros(len(starts), np.int64)
    for (kind, steps), size in zip(_STEPS.items(), _SIZES):
        shape = shape * size + np.searchsorted(steps, counts[kind], side="right")
    return shape * 2 + (counts["assign"] > 0)


def labelled_examples(rows: int = 300, seed: int = 5) -> list[tuple[str, list[int]]]:
    """A small labelled table: texts, and for each of their words 1 if it holds a secret.

    All values are made up from random characters.
    """
    rng = np.random.default_rng(seed)
    draw = lambda letters, low, high: "".join(rng.choice(list(letters), rng.integers(low, high)))
    hexadecimal, small, capital = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyzéñü", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    mixed = small[:26] + capital + "0123456789"
    secrets = [
        lambda: [("password=" + draw(hexadecimal, 12, 24), 1)], lambda: [("passwd:", 0), (draw(mixed, 12, 24), 1)],
        lambda: [("token", 0), ("=", 0), ('"' + draw(hexadecimal, 30, 44) + '"', 1)], lambda: [("secret:", 0), (draw(mixed, 24, 44), 1)],
        lambda: [("AKIA" + draw(capital + "0123456789", 16, 17), 1)], lambda: [("key=" + draw(mixed, 20, 40), 1)],
        lambda: [("ghp_" + draw(mixed, 30, 37), 1)], lambda: [("api_key", 0), ("=", 0), ("'" + draw(mixed, 20, 40) + "'", 1)],
    ]
    others = [
        lambda: [(draw("0123456789", 1, 18), 0)], lambda: [(draw(capital, 2, 20) + "!!", 0)], lambda: [(draw(small, 2, 12) + "$$$", 0)],
        lambda: [(draw(small, 4, 9) + ".28@mail" + draw("0123456789", 1, 2) + ".example.com", 0)], lambda: [("|", 0)],
        lambda: [(".".join(draw("123456789", 1, 4) for _ in range(4)), 0)], lambda: [("+1", 0), ("(555)", 0), ("555-" + draw("0123456789", 4, 5), 0)],
        lambda: [("https://www." + draw(small[:26], 4, 12) + ".example/" + draw(small[:26], 3, 12), 0)], lambda: [("2.0.", 0)],
        lambda: [("name=" + draw(small, 3, 12), 0)], lambda: [("note:", 0)], lambda: [("=", 0)], lambda: [(draw(small, 16, 40), 0)],
        lambda: [("2024-03-" + draw("12", 2, 3), 0)], lambda: [(draw(capital, 1, 2) + draw(small, 12, 20) + ".", 0)], lambda: [("x=" + draw("0123456789", 1, 5), 0)],
    ]
    table = []
    for _ in range(rows):
        words: list[tuple[str, int]] = []
        for _ in range(rng.integers(2, 6)):
            words += [(draw(small, 1, 11) + ("." if rng.random() < 0.2 else ""), 0) for _ in range(rng.integers(1, 6))]
            pick = secrets if rng.random() < 0.3 else others
            words += pick[rng.integers(len(pick))]()
        table.append((" ".join(w for w, _ in words), [label for _, label in words]))
    return table


class SecretFinder:
    """The conditional random field; label 1 marks a word that holds a secret.

    A word's scores come from its own shape and those of its neighbours, so
    they are sums of three table lookups.
    """

    def __init__(self) -> None:
        features = _SHAPE_FEATURES.shape[1]
        self.weights = np.zeros((3 * features + 1, 2))
        self.transitions = np.zeros((2, 2))
        self._tables()

    def _tables(self) -> None:
        features = _SHAPE_FEATURES.shape[1]
        self.own, self.before, self.after = (_SHAPE_FEATURES @ self.weights[k * features:(k + 1) * features] for k in range(3))
        self.own = self.own + self.weights[-1]

    def emissions(self, shapes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
        """Scores of both labels for each word."""
        scores = self.own[shapes]
        same = (text_of[1:] == text_of[:-1])[:, None]
        scores[1:] += self.before[shapes[:-1]] * same
        scores[:-1] += self.after[shapes[1:]] * same
        return scores

    def fit(self, examples: list[tuple[str, list[int]]], steps: int = 150, rate: float = 0.1) -> "SecretFinder":
        """Raises the likelihood of whole label sequences, by forward and backward sums."""
        longest = max(len(labels) for _, labels in examples)
        features = _SHAPE_FEATURES.shape[1]
        x = np.zeros((len(examples), longest, 3 * features + 1))
        y, real = np.zeros((len(examples), longest), int), np.zeros((len(examples), longest), bool)
        for row, (text, labels) in enumerate(examples):
            block = next(text_blocks(pa.array([text])))
            starts, ends, _ = word_spans(block, _WORD)
            own = _SHAPE_FEATURES[word_shapes(block.data, starts, ends)]
            n = len(labels)
            x[row, :n, :features], x[row, 1:n, features:2 * features], x[row, :n - 1, 2 * features:-1] = own, own[:-1], own[1:]
            x[row, :n, -1], y[row, :n], real[row, :n] = 1, labels, True
        truth = np.eye(2)[y] * real[..., None]
        pairs = np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:])
        moments = [np.zeros_like(v) for v in (self.weights, self.transitions, self.weights, self.transitions)]
        for step in range(1, steps + 1):
            e = (x.reshape(-1, x.shape[2]) @ self.weights).reshape(*y.shape, 2)
            t = self.transitions
            forward, backward = np.zeros_like(e), np.zeros_like(e)
            forward[:, 0] = e[:, 0]
            for k in range(1, longest):
                forward[:, k] = np.logaddexp(forward[:, k - 1, :1] + t[0], forward[:, k - 1, 1:] + t[1]) + e[:, k]
                forward[:, k][~real[:, k]] = forward[:, k - 1][~real[:, k]]
            total = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
            both = np.zeros((2, 2))
            for k in range(longest - 2, -1, -1):
                onward = e[:, k + 1] + backward[:, k + 1]
                joint = forward[:, k, :, None] + t + onward[:, None, :] - total[:, None, None]
                both += np.exp(joint[real[:, k + 1]]).sum(axis=0)
                step_back = np.logaddexp(t[:, 0] + onward[:, :1], t[:, 1] + onward[:, 1:])
                backward[:, k] = np.where(real[:, k + 1, None], step_back, 0)
            likely = np.exp(forward + backward - total[:, None, None]) * real[..., None]
            slopes = [(x.reshape(-1, x.shape[2]).T @ (truth - likely).reshape(-1, 2)) / len(y) - 1e-3 * self.weights, (pairs - both) / len(y)]
            for k, (value, slope) in enumerate(zip((self.weights, self.transitions), slopes)):
                moments[k] = 0.9 * moments[k] + 0.1 * slope
                moments[k + 2] = 0.99 * moments[k + 2] + 0.01 * slope ** 2
                value += rate * (moments[k] / (1 - 0.9 ** step)) / (np.sqrt(moments[k + 2] / (1 - 0.99 ** step)) + 1e-8)
        self._tables()
        return self

    def label(self, shapes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
        """The likeliest label sequence of each text, for many texts at once.

        Where label 0 leads by more than both transitions of a word can weigh,
        the word has label 0 in every best sequence.  Such words cut the texts
        into short runs, and Viterbi steps through all runs together.
        """
        scores = self.emissions(shapes, text_of)
        spread = 2 * (self.transitions.max() - self.transitions.min())
        open_words = np.flatnonzero(scores[:, 0] - scores[:, 1] <= spread)
        labels = np.zeros(len(shapes), np.int8)
        if not len(open_words):
            return labels
        fresh = np.append(True, (np.diff(open_words) > 1) | (np.diff(text_of[open_words]) != 0))
        begins = np.flatnonzero(fresh)
        lengths = np.diff(np.append(begins, len(open_words)))
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = open_words[begins[order]], lengths[order]
        has_before = (begins > 0) & (text_of[begins - 1] == text_of[begins])
        best = scores[begins] + self.transitions[0] * has_before[:, None]
        came = np.zeros((len(shapes), 2), np.int8)
        steps = int(lengths[0])
        active = np.searchsorted(-lengths, -np.arange(steps), side="left")
        for k in range(1, steps):
            n = active[k]
            ways = best[:n, :, None] + self.transitions
            came[begins[:n] + k] = ways.argmax(axis=1)
            best[:n] = ways.max(axis=1) + scores[begins[:n] + k]
        final = begins + lengths - 1
        has_after = (final + 1 < len(shapes)) & (text_of[np.minimum(final + 1, len(shapes) - 1)] == text_of[final])
        now = (best + self.transitions[:, 0] * has_after[:, None]).argmax(axis=1)
        labels[final] = now
        for k in range(1, steps):
            n = active[k]
            now[:n] = came[final[:n] - k + 1, now[:n]]
            labels[final[:n] - k] = now[:n]
        return labels


def train_secret_finder() -> SecretFinder:
    """The model fitted to ``labelled_examples``."""
    return SecretFinder().fit(labelled_examples())


_VALUE = re.compile(r"""(?:[^=:]*[=:])?["'(\[<]*(.*?)["')\]>.,;!?]*\Z""", re.S)


def _secrets(block: Block, model: SecretFinder) -> dict[int, list[tuple[int, int]]]:
    """Byte spans of words that hold secrets, by text, counted from its start."""
    starts, ends, first = word_spans(block, _WORD)
    text_of = np.repeat(np.arange(len(block.starts)), np.diff(first))
    found: dict[int, list[tuple[int, int]]] = {}
    for word in np.flatnonzero(model.label(word_shapes(block.data, starts, ends), text_of)):
        at = block.starts[text_of[word]]
        found.setdefault(int(text_of[word]), []).append((starts[word] - at, ends[word] - at))
    return found


def all_spans(block: Block, texts: list[str | None], model: SecretFinder) -> Iterator[list[tuple[str, int, int]]]:
    """For each text the pattern spans, then secrets that overlap none of them."""
    secrets = _secrets(block, model)
    for row, text in enumerate(texts):
        spans = pattern_spans(text or "")
        taken = list(spans)
        data = text.encode() if row in secrets else b""
        for low, high in secrets.get(row, ()):
            word = data[low:high].decode()
            inner = _VALUE.match(word)
            start = len(data[:low].decode())
            start, end = (start + inner.start(1), start + inner.end(1)) if inner[1] else (start, start + len(word))
            if all(end <= s or start >= e for _, s, e in taken):
                spans.append((SECRET, start, end))
        yield spans


_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def find_personal_data(docs: DataFrame, model: SecretFinder | None = None, text_column: str = "text", spans_column: str = "spans",
                       masked_column: str | None = None) -> DataFrame:
    """Adds an array of ``(kind, start, end)`` in characters, end exclusive, in
    the order of KINDS with secrets last, then by start.

    With ``masked_column`` it also adds the text with each span replaced by its
    kind in brackets; of overlapping spans the one that starts first is
    masked up to the end of the last.  A null text has no spans and stays
    null.  Columns that have the new names are replaced.
    """
    model = model or train_secret_finder()
    fresh = [spans_column] + ([masked_column] if masked_column else [])
    kept = [c for c in docs.columns if c not in fresh or c == text_column]
    at = kept.index(text_column)
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField(spans_column, _SPANS)])
    if masked_column:
        schema = schema.add(T.StructField("_masked", T.StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(at)):
                rows = batch.slice(block.first, len(block.starts))
                texts = rows.column(at).to_pylist()
                spans = list(all_spans(block, texts, model))
                kinds, starts, ends = (pa.array([s[k] for row in spans for s in row], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64())))
                entries = pa.StructArray.from_arrays([kinds, starts, ends], ["kind", "start", "end"])
                columns = [*rows.columns, pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(row) for row in spans]), pa.int32()), entries)]
                if masked_column:
                    columns.append(pa.array([mask(t, s) if s else t for t, s in zip(texts, spans)], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    found = docs.select(*kept).mapInArrow(run, schema)
    return found.withColumn(masked_column, F.col("_masked")).drop("_masked") if masked_column else found


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with its spans replaced by their kinds in brackets."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the table ``documents``: counts by kind, a fingerprint
    of the pattern spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS],
                        F.sha2(_written(F.filter("spans", lambda s: s["kind"] != SECRET)), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
