"""Toxicity: the field against all taggings of short texts, and held-out documents."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pytest

from meterlytics.llm import toxic_spans
from meterlytics.llm.queries import toxic_documents
from meterlytics.llm.toxic_spans import fit_toxicity_model, letter_groups, marginals, score_toxicity

SCHEMA = "doc_id long, text string, score string, spans string, label int"


@pytest.mark.parametrize("coupling", [-1.5, 0.0, 2.5])
def test_probabilities_against_all_taggings(coupling, monkeypatch):
    monkeypatch.setattr(toxic_spans, "PART", 3)
    odds, starts = np.random.default_rng(1).normal(0, 2, 10), [0, 1, 5]
    one, two = np.zeros(10), np.zeros(10)
    total = 0.0
    for tags in itertools.product((0, 1), repeat=10):
        pairs = np.array([0] + [a * b for a, b in itertools.pairwise(tags)])
        pairs[starts] = 0
        weight = np.exp(np.dot(tags, odds) + coupling * pairs.sum())
        total, one, two = total + weight, one + weight * np.array(tags), two + weight * pairs
    found = marginals(odds, np.array(starts), coupling)
    assert found[0] == pytest.approx(one / total) and found[1] == pytest.approx(two / total)


def test_letter_groups_ignore_case_and_share_beginnings():
    table = letter_groups(["Awful", "awful", "awfully", "ab"])
    assert (table[0] == table[1]).all()
    assert (table[0, :3] == table[2, :3]).all() and table[0, -2] != table[2, -2]
    assert not table[3, :len(toxic_spans.PREFIXES)].any()


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents; in toxic ones, some words begin with ``grub``."""
    rng = np.random.default_rng(3)
    words = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ta") for b in ("ne", "ri", "su") for c in ("", "da", "po")]
    bad = ["grubben", "grubbo", "grubbir", "grubbel"]
    rows = []
    for i in range(400):
        text = rng.choice(words, rng.integers(20, 200))
        if i % 4 == 0:
            text[rng.integers(0, len(text), 4)] = rng.choice(bad, 4)
        rows.append((i, " ".join(text) + ".", "x", None, int(i % 4 == 0)))
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_finds_toxic_documents_and_words(spark, documents):
    model = fit_toxicity_model(documents, documents.where("doc_id < 200"))
    text = "Kane, losuda GRUBBATH mirida tanepo.\nlone"
    extra = spark.createDataFrame([(900, text, "x", None, None), (901, None, None, None, None), (902, "", None, None, None),
                                   (903, "1 2 ?", None, None, None), (904, "kane losuda " * 200_000, None, None, None)], SCHEMA)
    scores = {r["carried"]["doc_id"]: r for r in score_toxicity(documents.union(extra), model, ["doc_id", "score"]).collect()}
    held = [(r["score"] >= 0.7) == (i % 4 == 0) for i, r in scores.items() if 200 <= i < 400]
    assert np.mean(held) > 0.95
    span = scores[900]["spans"][0]
    assert text[span["start"]:span["start"] + span["length"]] == "GRUBBATH" and len(scores[900]["spans"]) == 1
    assert [scores[i]["score"] for i in (901, 902, 903)] == [0, 0, 0]
    assert scores[904]["score"] < 0.5 and not any(scores[i]["spans"] for i in (901, 902, 903, 904))


def test_without_labels_of_both_kinds(spark, documents):
    assert fit_toxicity_model(documents, documents.where("label = 0")) is None
    assert fit_toxicity_model(documents.limit(0), documents) is None
    rows = score_toxicity(documents.limit(3), None).collect()
    assert [(r["score"], r["spans"]) for r in rows] == [(0.5, [])] * 3


def test_held_out_documents_of_a_table(spark, odd):
    import duckdb

    folder = os.path.join(os.path.dirname(odd), "sf0.1")
    toxic = dict(duckdb.sql(f"SELECT doc_id, toxic FROM '{folder}/labels.parquet'").fetchall())
    rows = [r for r in toxic_documents(spark, folder).collect() if r["held_out"] and r["doc_id"] in toxic]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1 for r in rows)
    found = {kind: np.mean([r["predicted"] for r in rows if toxic[r["doc_id"]] == kind]) for kind in (0, 1)}
    assert found[1] > 0.85 and found[0] < 0.02
