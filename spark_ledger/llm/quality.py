"""Document quality from attention over passages.

A document is a bag of passages and only the document has a label.  Every
passage is encoded as a small vector; a gated attention learns from the
document labels which passages matter, and the document's score comes from the
passage vectors weighted by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_ledger.llm.text_arrays import Block, SpanHasher, byte_class, text_blocks, word_spans

#: Passages have at most this many bytes, however long the text.
PASSAGE_BYTES = 512
#: The model is fitted to at most this many labelled documents.
TRAINING_DOCUMENTS = 4000

_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_kinds() -> tuple[np.ndarray, int]:
    """Maps a byte to its kind: lower case, upper case, digit, white space,
    line break, beyond ASCII, each punctuation mark, anything else."""
    kinds = np.full(256, 6 + len(_MARKS))
    for kind, low, high in ((0, 97, 123), (1, 65, 91), (2, 48, 58), (5, 128, 256)):
        kinds[low:high] = kind
    kinds[[32, 9]] = 3
    kinds[[10, 13]] = 4
    for place, mark in enumerate(_MARKS):
        kinds[ord(mark)] = 6 + place
    return kinds, 7 + len(_MARKS)


_KINDS, _KIND_COUNT = _byte_kinds()
_WORD = byte_class(" \t\n\v\f\r")
FEATURES = _KIND_COUNT + 3


def encode_passages(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and each text's first passage, in order.

    The features are the square roots of the shares of each kind of byte, of
    words that repeat the word before them and of words that repeat the one
    two before, and the length of an average word.  Every text has at least
    one passage; that of an empty text is all zeros.
    """
    lengths = block.ends - block.starts
    parts = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    first = np.cumsum(parts) - parts
    total = int(parts.sum())
    place = np.arange(total) - np.repeat(first, parts)
    opens = np.repeat(block.starts, parts) + place * np.repeat(lengths, parts) // np.repeat(parts, parts)
    passage = np.repeat(np.arange(total), np.diff(np.append(opens, len(block.data))))
    counts = np.bincount(passage * _KIND_COUNT + _KINDS[block.data], minlength=total * _KIND_COUNT)
    features = np.zeros((total, FEATURES), np.float32)
    sizes = np.maximum(np.diff(np.append(opens, len(block.data))), 1)
    features[:, :_KIND_COUNT] = np.sqrt(counts.reshape(total, _KIND_COUNT) / sizes[:, None])
    starts, ends, _ = word_spans(block, _WORD)
    if len(starts):
        hashes = SpanHasher(block.data)(starts, ends)
        of = passage[starts]
        words = np.maximum(np.bincount(of, minlength=total), 1)
        for back in (1, 2):
            same = (hashes[back:] == hashes[:-back]) & (of[back:] == of[:-back])
            features[:, _KIND_COUNT + back - 1] = np.sqrt(np.bincount(of[back:][same], minlength=total) / words)
        features[:, _KIND_COUNT + 2] = np.log1p(np.bincount(of, ends - starts, minlength=total) / words)
    return features, first


class AttentionModel:
    """Gated attention over passages; fitted by gradient descent with momentum estimates (Adam)."""

    def __init__(self, width: int = 16, seed: int = 11):
        rng = np.random.default_rng(seed)
        start = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.center = np.zeros(FEATURES, np.float32)
        self.scale = np.ones(FEATURES, np.float32)
        self.weights = {"encode": start(FEATURES, width), "bias": np.zeros(width, np.float32), "tanh": start(width, width),
                        "gate": start(width, width), "attend": start(width, 1), "out": start(width, 1), "level": np.zeros(1, np.float32)}

    def _forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, x = self.weights, (features - self.center) / self.scale
        h = np.tanh(x @ w["encode"] + w["bias"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = np.exp(((t * g) @ w["attend"])[:, 0])
        sizes = np.diff(np.append(first, len(features)))
        a = e / np.repeat(np.add.reduceat(e, first), sizes)
        z = np.add.reduceat(h * a[:, None], first)
        p = 1 / (1 + np.exp(-(z @ w["out"] + w["level"])[:, 0]))
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": p, "sizes": sizes}

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document."""
        return self._forward(features, first)["p"].astype(np.float64)

    def attention(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Weight of each passage in its document."""
        return self._forward(features, first)["a"]

    def _gradients(self, f: dict[str, np.ndarray], first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        d = ((f["p"] - labels) / len(labels))[:, None].astype(np.float32)
        dz = np.repeat(d @ w["out"].T, f["sizes"], axis=0)
        da = (dz * f["h"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(da * f["a"], first), f["sizes"])
        ds = (f["a"] * (da - mean))[:, None]
        du = ds @ w["attend"].T
        dt, dg = du * f["g"] * (1 - f["t"] ** 2), du * f["t"] * f["g"] * (1 - f["g"])
        dh = (dz * f["a"][:, None] + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ dh, "bias": dh.sum(axis=0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "attend": (f["t"] * f["g"]).T @ ds, "out": f["z"].T @ d, "level": d.sum(axis=0)}

    def fit(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.02) -> "AttentionModel":
        self.center, self.scale = features.mean(axis=0), features.std(axis=0) + 0.02
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            found = self._gradients(self._forward(features, first), first, labels)
            for k, g in found.items():
                g = g + 1e-4 * self.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] = self.weights[k] - (rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            features, first = encode_passages(block)
            bounds = np.append(first, len(features)) * FEATURES
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(features.ravel())),
                batch.column(1).slice(block.first, len(first))], ["features", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", most_documents: int = TRAINING_DOCUMENTS) -> AttentionModel | None:
    """Fits the model to labelled documents, or returns None if there are none.

    Of more than ``most_documents`` labelled rows, those with the smallest
    hash of their id are used.  Rows with a null label are left out.
    """
    named = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).dropna()
    chosen = named.orderBy(F.xxhash64("id"), "id", "label").limit(most_documents)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    rows = texts.select("text", "label").mapInArrow(_passages, "features array<float>, label double").toPandas()
    if rows.empty:
        return None
    rows = rows.iloc[np.lexsort((rows.features.map(sum), rows.label))]
    sizes = rows.features.map(len).to_numpy() // FEATURES
    features = np.concatenate(rows.features.to_numpy()).reshape(-1, FEATURES)
    return AttentionModel().fit(features, np.cumsum(sizes) - sizes, rows.label.to_numpy())


def score_quality(docs: DataFrame, model: AttentionModel | None, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Adds the probability that a document is good; without a model it is 0.5.

    Null and empty texts are scored as one empty passage.  A column that has
    the new name is replaced.
    """
    kept = [c for c in docs.columns if c != score_column]
    at = kept.index(text_column)
    schema = docs.select(*kept).schema.add(score_column, T.DoubleType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(at)):
                features, first = encode_passages(block)
                scores = model.scores(features, first) if model else np.full(len(first), 0.5)
                yield pa.RecordBatch.from_arrays([*batch.slice(block.first, len(first)).columns, pa.array(scores)], [*kept, score_column])

    return docs.select(*kept).mapInArrow(run, schema)


def learnable(id_column: str = "doc_id"):
    """Rows that labels may be learned from; the other fifth is held out."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 != 0


def score_documents_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the table ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(learnable())
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", (~learnable()).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
