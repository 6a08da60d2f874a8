"""Toxic words and documents, by a linear-chain conditional random field.

Every word of a text is toxic or not, and a toxic word makes its neighbours more likely
to be toxic. How likely a word is by itself follows from its letters: the word, its
beginnings and its ending.

1. Documents are labelled, words are not. In a toxic document, the words whose letters stand
   mostly in toxic documents count as toxic; all other words count as clean.
2. The field's weights are fitted to these words by gradient ascent on their likelihood.
3. Forward and backward messages give each word's probability of being toxic, given the whole text.
4. A document's score follows from its words' probabilities and its length. Words that are
   more likely toxic than not are reported with their place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from meterlytics.llm.shingles import mix, slices, window_hashes, word_hashes
from meterlytics.llm.steps import materialise

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (3, 4, 5, 6, 7, 8)
WIDTH = len(PREFIXES) + 2
#: Weights of letter groups, by hash; the first stands for a group that a short word lacks.
WEIGHTS = 1 << 18
#: Words that a worker process remembers.
KNOWN_WORDS = 500_000
#: Chains are cut into parts of so many words, whose messages are passed on side by side.
PART = 1000
STEPS = 80
#: A letter group tells toxic words if it multiplies the odds of a toxic document by so much, and how surely.
TELLING_ODDS, SURPRISE = 5.0, 7.0
#: Longer texts are not used for fitting; scoring covers every text.
FIT_CHARS = 20_000


def _number(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(WEIGHTS - 1)).astype(np.int64) + 1


def _letters(parts: list[str], most: int) -> np.ndarray:
    """Code points of the first ``most`` letters, a row per part; 0 where there are fewer."""
    return np.array(parts, f"U{most}").view(np.uint32).reshape(len(parts), most).astype(np.uint64)


def letter_groups(words: list[str]) -> np.ndarray:
    """Numbers of each word's letter groups, a row per word: beginnings, the whole word and its ending."""
    words = [w.lower() for w in words]
    letters = _letters(words, PREFIXES[-1])
    ending = _letters([w[-3:] for w in words], 3)
    columns, begun = [], np.zeros(len(words), np.uint64)
    for n in range(PREFIXES[-1]):
        begun = mix(begun + letters[:, n])
        if n + 1 in PREFIXES:
            columns.append(np.where(letters[:, n] > 0, _number(begun), 0))
    whole = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ended = mix(mix(mix(ending[:, 0]) + ending[:, 1]) + ending[:, 2] + np.uint64(1 << 40))
    return np.column_stack([*columns, _number(whole), _number(ended)])


def _pass_on(own: np.ndarray, fresh: np.ndarray, coupling: float) -> np.ndarray:
    """Messages along a chain of words, as the ratio of toxic to clean.

    ``own`` is each word's own ratio; at a ``fresh`` word a new text starts. The message before a
    part is forgotten at a known rate, so each part starts early enough to be exact.
    """
    rate = np.tanh(abs(coupling) / 4)
    early = int(np.ceil(40 / -np.log(rate))) if rate > 0 else 1
    parts = -(-len(own) // PART)
    at = np.arange(-early, PART)[:, None] + PART * np.arange(parts)
    valid = (at >= 0) & (at < len(own))
    at = np.where(valid, at, 0)
    own, fresh, strength = own[at], fresh[at] | ~valid, np.exp(coupling)
    message = np.empty_like(own)
    last = np.zeros(parts)
    for step in range(len(own)):
        last = own[step] * np.where(fresh[step], 1.0, (1 + last * strength) / (1 + last))
        message[step] = last
    return message[early:].T[valid[early:].T]


def marginals(odds: np.ndarray, starts: np.ndarray, coupling: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each word is toxic, and that it and the word before it both are.

    ``odds``: log ratio of toxic to clean of each word by itself; ``starts``: where texts begin.
    """
    own = np.exp(np.clip(odds, -30, 30))
    first = np.zeros(len(own), bool)
    first[starts] = True
    last = np.append(first[1:], True) if len(own) else first
    before = _pass_on(own, first, coupling)
    # Backwards, a word's message holds its own ratio and that of all words after it.
    after = _pass_on(own[::-1], last[::-1], coupling)[::-1]
    ratio = before * after / own
    previous = np.where(first, 0.0, np.append(0.0, before[:-1]))
    both = previous * np.exp(coupling) * after
    return ratio / (1 + ratio), both / (1 + after + previous + both)


@dataclass
class ToxicityModel:
    """``weights`` of letter groups, ``bias`` and ``coupling`` of the field, ``calibration`` of document scores."""

    weights: np.ndarray
    bias: float
    coupling: float
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def odds(self, groups: np.ndarray) -> np.ndarray:
        return self.weights[groups].sum(axis=1) + self.bias

    def document_scores(self, likely: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Scores of texts of ``sizes`` words; one without words scores 0."""
        scores = 1 / (1 + np.exp(-np.clip(_evidence(likely, starts, sizes) @ self.calibration, -30, 30)))
        return np.where(sizes > 0, scores, 0.0)


def _evidence(likely: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What a document's score is computed from: toxic words, length and a constant.

    A word counts by the square of its probability, so many unlikely ones do not add up in a long text.
    """
    expected = np.zeros(len(sizes))
    if len(likely):
        expected[sizes > 0] = np.add.reduceat(np.square(likely), starts[sizes > 0])
    return np.column_stack([np.log(expected + 0.01), np.log(sizes + 20), np.ones(len(sizes))])


def telling_groups(groups: np.ndarray, document: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Which letter groups stand mostly in toxic documents, by more than chance allows.

    ``groups`` and ``document`` have a row per word; ``labels`` one per document.
    """
    both, toxic = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    for column in groups.T:
        pairs = np.unique(document * WEIGHTS + column)
        both += np.bincount(pairs % WEIGHTS, minlength=WEIGHTS)
        toxic += np.bincount(pairs % WEIGHTS, labels[pairs // WEIGHTS], WEIGHTS)
    usual, share = labels.mean(), toxic / np.maximum(both, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = toxic * np.log(share / usual) + np.nan_to_num((both - toxic) * np.log((1 - share) / (1 - usual)))
    telling = (share * (1 - usual) > TELLING_ODDS * usual * (1 - share)) & (surprise > SURPRISE)
    telling[0] = False
    return telling


def distinct_texts(texts: list[str]) -> list[int]:
    """Positions of texts that are no near copy of an earlier one, by four minimum hashes of their word triples."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for i, text in enumerate(texts):
        words = word_hashes(text, fold_case=True)
        triples = window_hashes(words, min(3, len(words))) if len(words) else np.zeros(1, np.uint64)
        own = {(turn, int(mix(triples + np.uint64(turn)).min())) for turn in range(4)}
        if not own & seen:
            kept.append(i)
        seen |= own
    return kept


def _ascend(slopes, weights: dict[str, np.ndarray]) -> None:
    """Raise a likelihood by Adam; ``slopes`` gives its gradient at the present ``weights``."""
    first, second = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        for k, slope in slopes().items():
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope ** 2
            weights[k] += 0.1 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)


def calibrate(evidence: np.ndarray, labels: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, each document with its share of the population."""
    found = np.zeros(evidence.shape[1])
    for _ in range(30):
        score = 1 / (1 + np.exp(-np.clip(evidence @ found, -30, 30)))
        slope = evidence.T @ (shares * (labels - score)) - 1e-3 * found
        curve = (evidence * (shares * score * (1 - score))[:, None]).T @ evidence + 1e-3 * np.eye(len(found))
        found = found + np.linalg.solve(curve, slope)
    return found


def train(texts: list[str], labels: np.ndarray, shares: np.ndarray) -> ToxicityModel:
    """Fit the field and the document scores; ``shares`` weighs the documents for the latter."""
    known: dict[str, int] = {}
    found = [np.array([known.setdefault(w, len(known)) for w in WORD.findall(t)], np.int32) for t in texts]
    sizes, codes = np.array(list(map(len, found))), np.concatenate(found)
    starts = np.cumsum(sizes) - sizes
    words = list(known)
    groups = np.vstack([letter_groups(words[i:i + 50_000]).astype(np.int32) for i in range(0, len(words), 50_000)])
    document = np.repeat(np.arange(len(texts)), sizes)
    once = np.unique(document * len(words) + codes)
    telling = telling_groups(groups[once % len(words)], once // len(words), labels)
    tagged = telling[groups].any(axis=1)[codes] & (labels[document] == 1)
    fresh = starts[sizes > 0]
    pairs = tagged[1:] & tagged[:-1] & (document[1:] == document[:-1])
    w = {"weights": np.zeros(WEIGHTS), "bias": np.full(1, -4.0), "coupling": np.zeros(1)}

    def slopes() -> dict[str, np.ndarray]:
        likely, both = marginals((w["weights"][groups].sum(axis=1) + w["bias"])[codes], fresh, w["coupling"][0])
        error = np.bincount(codes, tagged - likely, len(known))
        pull = np.bincount(groups.ravel(), np.repeat(error, WIDTH), WEIGHTS) - 0.1 * w["weights"]
        pull[0] = 0
        return {"weights": pull, "bias": error.sum(keepdims=True),
                "coupling": np.array([pairs.sum() - both.sum() - w["coupling"][0]])}

    _ascend(slopes, w)
    model = ToxicityModel(w["weights"].astype(np.float32), float(w["bias"][0]), float(w["coupling"][0]))
    likely = marginals(model.odds(groups)[codes], fresh, model.coupling)[0]
    evidence = _evidence(likely, starts, sizes)
    model.calibration = calibrate(evidence, labels, shares)
    return model


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, max_documents: int = 3000) -> ToxicityModel | None:
    """Learn from the texts of labelled documents.

    ``documents``: ``doc_id``, ``text``. ``labels``: ``doc_id``, ``label`` (1 toxic, 0 clean). Rows with a
    null or another label are left out; a document with several labels is toxic if one says so. At most
    ``max_documents`` documents of up to ``FIT_CHARS`` characters are read, half of them toxic, picked by a
    hash of their id; near copies among them count once. Without documents of both kinds, there is no model.
    """
    known = materialise(labels.where("label IN (0, 1) AND doc_id IS NOT NULL")
                        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("label").cast("int").alias("label")))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = [known.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents // 2)
              for kind in (0, 1)]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .where(F.length("text") <= FIT_CHARS)
    sample = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("label", "text") \
        .orderBy("text", "label").limit(max_documents).collect()
    sample = [r for r in sample if WORD.search(r["text"])]
    sample = [sample[i] for i in distinct_texts([r["text"] for r in sample])]
    found = np.array([r["label"] for r in sample], float)
    if len(np.unique(found)) < 2:
        return None
    shares = np.where(found == 1, totals[1] / found.sum(), totals[0] / (1 - found).sum())
    return train([r["text"] for r in sample], found, shares / shares.mean())


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("probability", pa.float32())]))


def _tag(model: ToxicityModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for own in slices(batch.column(0)):
                texts = [t or "" for t in batch.column(0)[own].to_pylist()]
                if model is None:
                    scores, spans = np.full(len(texts), 0.5), [[] for _ in texts]
                else:
                    scores, spans = _tagged(model, texts, known)
                yield pa.record_batch([pa.array(scores, pa.float64()), pa.array(spans, _SPANS), batch.column(1)[own]],
                                      ["score", "spans", "carried"])
    return run


def _tagged(model: ToxicityModel, texts: list[str], known: dict[str, float]) -> tuple[np.ndarray, list[list[dict]]]:
    """Scores and toxic words of ``texts``; ``known`` keeps the odds of words met before."""
    found = [WORD.findall(t) for t in texts]
    sizes = np.array([len(words) for words in found])
    starts = np.cumsum(sizes) - sizes
    fresh = list({w for words in found for w in words} - known.keys())
    if len(known) + len(fresh) > KNOWN_WORDS:
        known.clear()
        fresh = list({w for words in found for w in words})
    if fresh:
        known.update(zip(fresh, model.odds(letter_groups(fresh)).tolist(), strict=True))
    odds = np.fromiter((known[w] for words in found for w in words), float, int(sizes.sum()))
    likely = marginals(odds, starts[sizes > 0], model.coupling)[0]
    spans: list[list[dict]] = [[] for _ in texts]
    toxic = np.flatnonzero(likely > 0.5)
    owner = np.searchsorted(starts, toxic, "right") - 1
    for i in np.unique(owner):
        places = [m.span() for m in WORD.finditer(texts[i])]
        for t in toxic[owner == i]:
            start, stop = places[t - starts[i]]
            spans[i].append({"start": start, "length": stop - start, "probability": likely[t]})
    return model.document_scores(likely, starts, sizes), spans


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, carry: list[str] | None = None) -> DataFrame:
    """Score every whole text from 0 (clean) to 1 (toxic) and point out its toxic words.

    Reads ``text``, and returns a row per input row: ``score``, ``spans`` (an array of ``start`` and
    ``length`` in characters and ``probability``, a toxic word each), and a struct ``carried`` with the columns
    named in ``carry`` (``doc_id`` by default). Null texts and those without words score 0 and have no
    spans. Without a model every score is 0.5.
    """
    rows = documents.select(F.col("text").cast("string").alias("text"), F.struct(*(carry or ["doc_id"])).alias("carried"))
    return rows.mapInArrow(_tag(model), "score double, spans array<struct<start: int, length: int, probability: float>>, "
                                        f"carried {rows.schema['carried'].dataType.simpleString()}")
