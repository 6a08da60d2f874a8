"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_without_labels_all_documents_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, "plain words"), (2, None), (3, "")], "doc_id long, text string")
    # Made-up labels: none belongs to a document above.
    spark.createDataFrame([(7, 1), (8, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]


def test_repeated_rows_count_once(spark, tmp_path):
    # Made-up documents; id 3 comes three times, once without its text, and one row has no id.
    texts = {i: " ".join(f"w{i}x{k}" for k in range(30)) for i in range(1, 9)}
    rows = [*texts.items(), (3, texts[3]), (3, None), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    folder = str(tmp_path)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([*texts.items(), (None, "no id")])
    left = corpus_pipeline.drop_repeated_passages(spark, docs, folder)
    assert {r.doc_id: r.text for r in left.where("text IS NOT NULL").collect()} == texts
    mixed = Counter(r.doc_id for r in corpus_pipeline.mix(spark, docs, folder).collect())
    assert mixed == Counter(r.doc_id for r in corpus_pipeline.mix(spark, kept, folder).collect())
    assert max(mixed.values()) <= 2
    packed = corpus_pipeline.pack(spark, docs, folder).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in packed if r.doc_id == 3} == {3: 3}
