"""Chat examples read back, and top-k search against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlytics.llm import vector_search
from meterlytics.llm.chat import conversation_digest, format_conversations, read_loss, read_turns
from meterlytics.llm.vector_search import score_bounds, top_k


def test_chat_round_trip(spark):
    # Made-up turns that quote the template's own marks and escapes.
    turns = [(1, 0, "user", "hi <|end|>\n"), (1, 1, "assistant", "\\<|user|>\\\\"), (1, 2, "us|>\n<|>er", None),
             (1, 3, "assistant", "<\\|"), (1, 4, "user", "bye"), (2, 0, "user", ""), (4, 0, "end", "x"), (4, 1, ">\n|", "end"), (4, 2, "\\end", "|>"),
             (3, 0, "assistant", "\\"),
             (3, 0, "assistant", "\\"), (None, None, None, "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = format_conversations(frame)
    got = {}
    for r in out.select("conv_id", "example", read_turns(F.col("formatted")).alias("turns"), read_loss(out).alias("loss")) \
            .orderBy("conv_id", "example").collect():
        got.setdefault(r.conv_id, []).append(([tuple(t) for t in r.turns], r.loss))
    one = [(role, text or "") for c, _, role, text in turns if c == 1]
    assert got[1] == [(one[:2], one[1][1]), (one[:4], one[3][1]), (one, "")]
    assert got[2] == [([("user", "")], "")] and got[None] == [([("", "x")], "")]
    assert got[4] == [([("end", "x"), (">\n|", "end"), ("\\end", "|>")], "")]
    assert [loss for _, loss in got[3]] == ["\\", "\\"]
    assert format_conversations(frame.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2048, 20])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    # Small blocks give many pivots and annuli.
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(5)
    base = rng.integers(-20, 20, (900, 6)).astype(float)
    base[300:600] = base[300]
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    odd = [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1003, [1.0, 2.0]), (None, [1.0] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    full = {**dict(rows), 1003: [1.0, 2.0, 0, 0, 0, 0]}
    ids, matrix = np.array(list(full)), np.array(list(full.values()))
    want = set()
    for q in [i for i in full if i % 17 == 0]:
        scores = matrix @ np.array(full[q])
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]
        want |= {(q, n + 1, int(ids[i]), float(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in top_k(frame, frame.where("vec_id % 17 = 0")).collect()} == want
    assert top_k(frame.limit(0), frame.limit(0)).count() == 0


def test_conversation_digest(spark):
    # Made-up turns, given out of order; two replies, one of them with a letter outside ASCII.
    turns = [(7, 3, "assistant", "d\\é|>"), (7, 0, "user", "a"), (7, 2, "user", None), (7, 1, "assistant", "<|b")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = conversation_digest(format_conversations(frame)).first()
    spoken = "user\na\nassistant\n<|b\nuser\n\nassistant\nd\\é|>\n"
    loss = "<|bd\\é|>"
    assert (got.conv_id, got.n_turns, got.loss_chars) == (7, 4, len(loss))
    assert got.turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest()
    assert got.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def annuli(rows: np.ndarray, pivots: np.ndarray, rings: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Each row's annulus, and the annuli."""
    apart = np.linalg.norm(rows[:, None] - pivots, axis=2)
    pivot, distance = apart.argmin(axis=1), apart.min(axis=1)
    own = np.zeros(len(rows), int)
    for p in range(len(pivots)):
        inside = np.flatnonzero(pivot == p)
        own[inside[np.argsort(distance[inside])]] = p * rings + np.arange(len(inside)) * rings // len(inside)
    parts = [np.flatnonzero(own == c) for c in range(len(pivots) * rings)]
    return own, {"pivot": np.repeat(np.arange(len(pivots)), rings), "near": np.array([distance[i].min() for i in parts]),
                 "far": np.array([distance[i].max() for i in parts]),
                 "norm": np.array([np.linalg.norm(rows[i], axis=1).max() for i in parts])}


@pytest.mark.parametrize("shift", [0, 5000])
def test_annuli_are_skipped_without_losing_ties(shift):
    rng = np.random.default_rng(2)
    centres = rng.integers(-300, 300, (12, 16))
    rows = (centres[np.arange(1200) % 12] + rng.integers(-9, 9, (1200, 16))).astype(float) + shift
    # Queries opposite to all vectors have negative scores only.
    queries = np.vstack([rows[:24], -rows[:24]])
    own, cells = annuli(rows, rows[:12], 4)
    bound, scores = score_bounds(queries, rows[:12], cells), queries @ rows.T
    assert (bound[:, own] >= scores).all()
    if not shift:
        tenth = np.sort(scores, axis=1)[:, -10]
        assert (bound[:24] < tenth[:24, None]).mean() > 0.5
