"""Document quality from labelled documents, by attention over passages.

A document is a bag of passages, and only the whole bag has a label. Each passage is
encoded by how often one class of character follows another. A gated attention
layer weighs the passages, and the weighted representation gives the score
(attention-based multiple-instance learning). Weights are learnt by gradient
descent on a bounded sample of labelled documents; scoring covers every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.llm.shingles import slices

PASSAGE_CHARS = 1000
#: Passages per text when fitting, which holds all sampled texts' passages at once.
MOST_PASSAGES = 64
HIDDEN = 12
STEPS = 400

#: Characters by class; letters outside ASCII count as lower case, anything else as other.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:'\"-()", "!?",
           "#*$%&|<>", "")
_CLASS_OF = np.full(0x250, len(CLASSES) - 1, np.uint8)
for _number, _characters in enumerate(CLASSES):
    _CLASS_OF[[ord(c) for c in _characters]] = _number
_CLASS_OF[0xC0:] = 0
FEATURES = len(CLASSES) ** 2 + 1


def passages(text: str | None, most: int | None = None) -> np.ndarray:
    """One feature row per passage of the whole text; at least one row.

    Passages have the same length in long texts as in others. With ``most``, a longer text has
    so many equal passages, each as long as needed.
    """
    points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
    classes = _CLASS_OF[np.minimum(points, len(_CLASS_OF) - 1)].astype(np.int64)
    count = max(1, len(points) // PASSAGE_CHARS)
    count = min(count, most or count)
    pairs = classes[:-1] * len(CLASSES) + classes[1:]
    own = np.arange(len(pairs)) * count // max(1, len(pairs))
    table = np.bincount(own * (FEATURES - 1) + pairs, minlength=count * (FEATURES - 1)).reshape(count, -1)
    total = table.sum(axis=1, keepdims=True)
    return np.hstack([np.sqrt(table / np.maximum(total, 1)), np.log1p(total) / 10]).astype(np.float32)


@dataclass
class AttentionModel:
    """``encode`` maps features to hidden units; ``value`` and ``gate`` give attention; ``out`` the score."""

    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Scores of bags whose passages begin at ``starts``, and what the gradient needs."""
        w = self.weights
        hidden = np.tanh(rows @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(hidden @ w["value"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        energy = (value * gate) @ w["attend"]
        sizes = np.diff(np.append(starts, len(rows)))
        power = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        share = power / np.repeat(np.add.reduceat(power, starts), sizes)
        bag = np.add.reduceat(share[:, None] * hidden, starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["out"] + w["out_bias"], -30, 30)))
        return score, {"hidden": hidden, "value": value, "gate": gate, "share": share, "bag": bag, "sizes": sizes}

    def gradient(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        w = self.weights
        score, s = self.forward(rows, starts)
        error = (score - labels) / len(labels)
        to_bag = np.repeat(error[:, None] * w["out"], s["sizes"], axis=0)
        pull = (to_bag * s["hidden"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(s["share"] * pull, starts), s["sizes"])
        to_energy = s["share"] * (pull - mean)
        to_value = to_energy[:, None] * w["attend"] * s["gate"] * (1 - s["value"] ** 2)
        to_gate = to_energy[:, None] * w["attend"] * s["value"] * s["gate"] * (1 - s["gate"])
        to_hidden = s["share"][:, None] * to_bag + to_value @ w["value"].T + to_gate @ w["gate"].T
        to_hidden *= 1 - s["hidden"] ** 2
        return {"encode": rows.T @ to_hidden, "encode_bias": to_hidden.sum(axis=0), "value": s["hidden"].T @ to_value,
                "gate": s["hidden"].T @ to_gate, "attend": (s["value"] * s["gate"]).T @ to_energy,
                "out": s["bag"].T @ error, "out_bias": error.sum()}


def train(rows: np.ndarray, starts: np.ndarray, labels: np.ndarray, seed: int = 0) -> AttentionModel:
    """Fit the weights by Adam over all bags at once."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (rows.shape[1], HIDDEN), "encode_bias": (HIDDEN,), "value": (HIDDEN, HIDDEN),
              "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "out": (HIDDEN,), "out_bias": ()}
    model = AttentionModel({k: np.asarray(rng.normal(0, 0.3, shape)) for k, shape in shapes.items()})
    first, second = ({k: np.zeros(shape) for k, shape in shapes.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        for k, slope in model.gradient(rows, starts, labels).items():
            slope = slope + 1e-4 * model.weights[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope ** 2
            move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
            model.weights[k] = model.weights[k] - 0.02 * move
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [passages(t, MOST_PASSAGES) for t in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "rows"])


def fit_quality_model(documents: DataFrame, labels: DataFrame, max_documents: int = 6000) -> AttentionModel | None:
    """Learn from the texts of labelled documents.

    ``documents``: ``doc_id``, ``text``. ``labels``: ``doc_id``, ``label`` (1 good, 0 bad). Rows with a
    null or another label are left out; a document with several labels counts as bad if one
    says so. At most ``max_documents`` documents, picked by a hash of their id, are
    read. Without any, there is no model.
    """
    chosen = (labels.where("label IN (0, 1) AND doc_id IS NOT NULL")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .join(F.broadcast(chosen), "doc_id").select("label", "text")
              .mapInArrow(_features, "label int, rows binary").orderBy("rows", "label").limit(max_documents).collect())
    if not sample:
        return None
    bags = [np.frombuffer(r["rows"], np.float32).reshape(-1, FEATURES) for r in sample]
    starts = np.cumsum([0, *map(len, bags[:-1])])
    return train(np.vstack(bags), starts, np.array([r["label"] for r in sample], float))


def _scores(model: AttentionModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slices(batch.column(0)):
                bags = [passages(t) for t in batch.column(0)[own].to_pylist()]
                starts = np.cumsum([0, *map(len, bags[:-1])])
                score = model.forward(np.vstack(bags), starts)[0] if model else np.full(len(bags), 0.5)
                yield pa.record_batch([pa.array(score, pa.float64()), batch.column(1)[own]], ["score", "carried"])
    return run


def score_quality(documents: DataFrame, model: AttentionModel | None, carry: list[str] | None = None) -> DataFrame:
    """Score every whole text from 0 (bad) to 1 (good).

    Reads ``text``, and returns a row per input row: ``score``, and a struct ``carried`` with the
    columns named in ``carry`` (``doc_id`` by default). Null texts score like empty ones.
    Without a model every score is 0.5.
    """
    rows = documents.select(F.col("text").cast("string").alias("text"), F.struct(*(carry or ["doc_id"])).alias("carried"))
    return rows.mapInArrow(_scores(model), f"score double, carried {rows.schema['carried'].dataType.simpleString()}")
