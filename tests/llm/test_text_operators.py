"""Corpus operators on texts against brute-force versions, over small made-up documents."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlytics.llm import tokens
from meterlytics.llm.divergence import quality_rules
from meterlytics.llm.language_model import BACKOFF, backoff_scores
from meterlytics.llm.mixing import mix_sources, mixed_documents, source_targets, split_quotas
from meterlytics.llm.near_duplicates import near_duplicates
from meterlytics.llm.packing import best_fit, fewest_sequences, pack_documents
from meterlytics.llm.quality_model import PASSAGE_CHARS, fit_quality_model, passages, score_quality
from meterlytics.llm.repeated_passages import remove_repeated_passages, repeated_spans
from meterlytics.llm.token_files import read_token_files, token_index, write_token_files
from meterlytics.llm.tokens import tokenizer_spec

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, component_id string, score string, n_words string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, nulls, blanks and a long text."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["été,", "Ünder", "foo|bar", "don't"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=30))
    texts += [t + "\n" + passage + " " + " ".join(rng.choices(words, k=9)) for t in texts[:12]]
    for text in texts[:20]:
        near = text.split(" ")
        near[len(near) // 2] = "changed"
        texts += [text, text.upper(), " ".join(near)]
    texts += [None, "", " \n\t", "one", "one", " ".join(rng.choices(words, k=6000)), "a b c d " * 40, "end  x  y\n\n z"]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[k], rng.choice(["en", None]), rng.choice(["a", "b", None]), "x", None, "y") for i, k in enumerate(order)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_near_duplicates(documents, rows):
    def shingles(text):
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        w = WORD.findall(text)
        return {tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())

    sets = {r[0]: shingles(r[1]) for r in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents, shingle_size=4).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}


def test_repeated_passages(documents, rows):
    first, kept = {}, {}
    for i, text, *_ in sorted(rows):
        w = WORD.findall(text or "")
        covered = set()
        for p in range(len(w) - 12):
            if first.setdefault(tuple(w[p:p + 13]), i) < i:
                covered |= set(range(p, p + 13))
        kept[i] = (len(w), len(covered), [x for p, x in enumerate(w) if p not in covered])
    got = remove_repeated_passages(documents, 13, carry=["n_words"]).select("*", F.col("carried.n_words").alias("extra")).collect()
    assert {r[0]: (r[2], r[3], WORD.findall(r.text or "")) for r in got} == kept
    assert {r.extra for r in got} == {"y"}
    texts = {r[0]: WORD.findall(r[1] or "") for r in rows}
    for s in repeated_spans(documents, 13).collect():
        assert s.source_id < s.doc_id
        assert texts[s.doc_id][s.start:s.start + s.n_words] == texts[s.source_id][s.source_start:s.source_start + s.n_words]


def test_quality_rules(documents, rows):
    got = {r.doc_id: tuple(r)[1:7] for r in quality_rules(documents).collect()}
    for i, text, *_ in rows:
        text = text or ""
        w = WORD.findall(text)
        runs = [tuple(w[p:p + 8]) for p in range(len(w) - 7)]
        seen = Counter(runs)
        repeated = len({q for p, r in enumerate(runs) if seen[r] > 1 for q in range(p, p + 8)})
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(w) < 20 or 100 * repeated > 30 * len(w)
        assert got[i] == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text),
                          len(lines) - len(set(lines)), repeated, failed)


@pytest.mark.parametrize("name,spaced", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_tokens_survive_files_and_packing(spark, documents, rows, tmp_path, name, spaced):
    spec = tokenizer_spec(name)
    tokenizer = Tokenizer.from_str(spec)
    ids = {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows}
    path = str(tmp_path / "tokens")
    write_token_files(documents, path, spec, spaced, 2)
    assert {r.doc_id: r.ids for r in read_token_files(spark, path).collect()} == ids
    start = 0
    for r in token_index(spark, path).orderBy("doc_id").collect():
        crc = zlib.crc32(np.array(ids[r.doc_id], "<u4").tobytes())
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[r.doc_id]), crc)
        start += r.n_tokens
    places, pieces = {}, {}
    for r in pack_documents(documents, spec, spaced, 2, capacity=128).collect():
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for spans in places.values():
        ends = np.cumsum([0] + [n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == ends[:-1].tolist() and ends[-1] <= 128
    for doc, parts in pieces.items():
        assert sum(n for *_, n in parts) == len(ids[doc])
        assert len(parts) == -(-len(ids[doc]) // 128) and all(n == 128 for p, _, n in parts if p)


@pytest.mark.parametrize("name,spaced", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_new_words_are_encoded_together_and_once(monkeypatch, name, spaced):
    words = ["".join(w) for w in itertools.product("aeikmnorst", repeat=3)]
    odd = ["don't", "x,y", ",,", "ΟΔΟΣ", "한국어", "e\u0301te\u0301", "日本語", "w12", "q" * 23, "q" * 24, "zqxjv" * 60, "ﬁn", "İ", "\u0301a"]
    text, other = " ".join(words), "  ".join(odd + words[::7]) + " \n"
    monkeypatch.setattr(tokens, "KNOWN_PARTS", 2000)
    encoder = tokens.Encoder(tokenizer_spec(name), spaced)
    given, direct = [], encoder._direct
    monkeypatch.setattr(encoder, "_direct", lambda texts: given.extend(texts) or direct(texts))
    reference = Tokenizer.from_str(tokenizer_spec(name))

    def same(*texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        got = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return got == [reference.encode(t or "", add_special_tokens=False).ids for t in texts]

    assert same(text, None, text) and len(given) <= 3
    given.clear()
    assert same(text) and not given
    assert same(other, "", text, "a\u00a0b " + other)
    # With room for fewer words than a text has, the oldest are encoded again.
    monkeypatch.setattr(tokens, "KNOWN_PARTS", 300)
    encoder.__init__(tokenizer_spec(name), spaced)
    assert same(text, other) and same(other, text) and same(*words[:500], *odd)


def test_best_fit_meets_its_bound():
    sizes = np.array(sorted([60] * 10 + [40] * 10 + [100] * 3, reverse=True))
    assert best_fit(sizes, 100)[0].max() + 1 == fewest_sequences(sizes, 100) == 13
    assert fewest_sequences(np.array([60] * 5), 100) == 5


def test_mix(documents, rows):
    mix = mix_sources(documents, (3, 1, 2), 1.5, 2.0)
    got = {r.doc_id: r for r in mix.collect()}
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    # One common rate per unit of weight, found by halving, fills all sources that do not stop at twice their size.
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (3, 1, 2), strict=True))
    low, high = 0.0, 2.0 * sum(sizes.values())
    for _ in range(200):
        rate = (low + high) / 2
        enough = sum(min(2 * n, rate * weight[s]) for s, n in sizes.items()) >= 1.5 * sum(sizes.values())
        low, high = (low, rate) if enough else (rate, high)
    targets = {s: min(2 * n, high * weight[s]) for s, n in sizes.items()}
    assert source_targets(dict(sizes), (3, 1, 2), 1.5, 2.0) == pytest.approx(targets)
    taken = Counter()
    for r in got.values():
        taken[r.source] += r.size * len(r.shards)
        assert len(r.shards) <= 2 and r.source_size == sizes[r.source]
    for source, target in targets.items():
        assert 0.97 * target <= taken[source] <= target + 1e-6
    assert {r.doc_id: r for r in mix_sources(documents.repartition(3), (3, 1, 2), 1.5, 2.0).collect()} == got
    copies = mixed_documents(documents, mix)
    assert copies.columns == documents.columns and copies.count() == sum(len(r.shards) for r in got.values())


def test_quotas_split_exactly():
    quotas = np.array([100, 7, 0, 41])
    dealt = split_quotas(quotas, 8, np.random.default_rng(1))
    assert dealt.shape == (8, 4) and (dealt.sum(axis=0) == quotas).all() and np.ptp(dealt.sum(axis=1)) <= 3


def test_quality_model_learns(spark, documents):
    # Made-up labelled texts: symbols after every word are bad.
    texts = [(i, ("plain words " if i % 3 else "plain*** words### ") * (5 + i % 90)) for i in range(400)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 400, 2)] + [(None, 1), (4, None)],
                                   "doc_id long, label int")
    scores = {r.carried.doc_id: r.score for r in score_quality(frame, fit_quality_model(frame, labels)).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 > 0) for i in range(1, 400, 2))
    none = fit_quality_model(frame, labels.limit(0))
    assert none is None and {r.score for r in score_quality(documents, none).collect()} == {0.5}


def test_empty_tables(spark, documents, tmp_path):
    empty, spec = documents.limit(0), tokenizer_spec("word_bpe_49k.json")
    assert near_duplicates(empty).count() == remove_repeated_passages(empty).count() == quality_rules(empty).count() == 0
    assert mix_sources(empty, (1,)).count() == pack_documents(empty, spec, False, 2).count() == 0
    write_token_files(empty, str(tmp_path / "none"), spec, False, 2)
    assert token_index(spark, str(tmp_path / "none")).count() == 0


def test_backoff_scores(documents, rows):
    spec = tokenizer_spec("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(spec)
    texts = {r[0]: [2, *tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in rows}
    pairs = Counter(p for t in texts.values() for p in zip(t, t[1:]))
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    total = sum(pairs.values())
    got = {r.doc_id: r for r in backoff_scores(documents, spec, False, 2).collect()}
    assert set(got) == set(texts)
    for i, t in texts.items():
        want = sum(np.log(pairs[p] / first[p[0]] if pairs[p] > 1 else BACKOFF * second[p[1]] / total) for p in zip(t, t[1:]))
        assert got[i].n_tokens == len(t) - 1 and got[i].log_score == pytest.approx(want)
    assert backoff_scores(documents.limit(0), spec, False, 2).count() == 0


def test_backoff_scores_encode_texts_once(documents):
    scores = backoff_scores(documents, tokenizer_spec("word_bpe_49k.json"), False, 2)
    # The texts are no longer part of the plan that counts each document's own pairs.
    assert "text#" not in scores._jdf.queryExecution().optimizedPlan().toString()


def test_near_duplicates_in_crowded_buckets(spark):
    # Made-up texts on one template, most of them too different from each other; every fifth has one near copy.
    rng = random.Random(5)
    template = [f"t{i}" for i in range(60)]
    texts = []
    for i in range(400):
        text = template + [f"own{i}x{k}" for k in range(20)]
        texts.append(" ".join(text))
        if i % 5 == 0:
            text[rng.randrange(62, 78)] = "changed"
            texts.append(" ".join(text))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(frame, 4, bands=6, band_rows=1).collect()}
    assert got == {i: i - (" changed" in t) for i, t in enumerate(texts)}


def test_repeated_rows_lose_the_whole_passage(spark):
    # Made-up texts: every document from 10 on comes twice and ends with all words of one of the first ten.
    passages = [" ".join(f"p{i}x{k}" for k in range(40)) for i in range(10)]
    rows = [*enumerate(passages), *((10 + i, f"before {p}") for i, p in enumerate(passages) for _ in range(2))]
    frame = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = [(r.doc_id, r.text, r.n_removed) for r in remove_repeated_passages(frame, 13).collect()]
    assert sorted(got) == [*((i, p, 0) for i, p in enumerate(passages)),
                           *((10 + i, "before ", 40) for i in range(10) for _ in range(2))]


def test_passages_of_long_texts_are_as_short_as_others():
    assert len(passages("word " * 40_000)) == 40_000 * 5 // PASSAGE_CHARS
