"""Rearranged texts against string slicing, and texts read back from them."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from meterlytics.llm import infilling
from meterlytics.llm.infilling import rearrange_for_infilling, restore_texts

SCHEMA = "doc_id long, text string, form string, carried string"


def sliced(doc_id: int | None, text: str | None, percent: int, suffix_first: int) -> tuple:
    """``doc_id, n_lines, form, prefix_chars, middle_chars, text``, one string at a time."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return doc_id, len(lines), "plain", None, None, text
    first, second = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(lines[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    if draws[3] % 100 < suffix_first:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of line feeds, half marks and characters of one to four bytes."""
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab\n\n<PSM>é€😀 ", k=rng.choice([0, 1, 2, 5, 40]))) for _ in range(300)]
    texts += [None, "", "\n", "one line", "has <M> inside", "x<P", "<S>", "long line\n" * 50_000]
    return [*((i, t, "x", "y") for i, t in enumerate(texts)), (None, "no\nid", None, None), (3, "an id\nagain", None, None)]


@pytest.mark.parametrize("percent", [100, 60])
def test_texts_are_cut_moved_and_restored(spark, rows, percent, monkeypatch):
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = rearrange_for_infilling(documents, 7, percent, 50).select(
        "carried.doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "text")
    want = [sliced(r[0], r[1], percent, 50) for r in rows]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert {r[2] for r in want} == {"plain", "psm", "spm"}
    back = restore_texts(found, ["doc_id"]).select("carried.doc_id", "text").collect()
    assert sorted(map(tuple, back), key=repr) == sorted(((r[0], r[1] or "") for r in rows), key=repr)


def test_texts_larger_than_a_block(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(infilling, "BLOCK", 5)
    texts = ["first\nsecond\nthird\n", "", "öne\ntwo", "x\n" * 20]
    draws = np.array([[1, 2, 0, 10], [0, 0, 0, 0], [0, 1, 0, 90], [7, 31, 0, 60]])
    moved = infilling.rearrange(pa.array(texts), draws, 100, 50)
    assert moved["text"][0].as_py() == "<S>third\n<P>first\n<M>second\n"
    assert moved["text"][2].as_py() == "<P><S>two<M>öne\n"
    assert infilling.restore(moved["text"], np.array(moved["form"].to_pylist(), object)).to_pylist() == texts


def test_empty_table(spark):
    assert rearrange_for_infilling(spark.createDataFrame([], SCHEMA)).count() == 0
