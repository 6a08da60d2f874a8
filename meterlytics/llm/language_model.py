"""How likely documents are under a stupid-backoff model of the whole corpus.

Texts become token ids, and pairs of neighbouring ids are counted over all
documents. A pair seen often enough scores its share of its first token's pairs; any other
backs off to a fixed part of its second token's share of all tokens. The count tables
are joined to every document's own pairs, and the logarithms are summed per
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.llm.shingles import slices
from meterlytics.llm.steps import materialise, small_side
from meterlytics.llm.tokens import encoder

BACKOFF = 0.4
ID_BITS = 24


def _pairs(ids: np.ndarray, end_id: int) -> np.ndarray:
    """Codes of neighbouring ids, from the end mark before the first id to the one after the last."""
    framed = np.concatenate([[end_id], ids, [end_id]]).astype(np.int64)
    return (framed[:-1] << ID_BITS) | framed[1:]


def _encoded(spec: str, spaced: bool):
    """Every text's ids, as the bytes of 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slices(batch.column(1)):
                ids, offsets = encoder(spec, spaced).encode(batch.column(1)[own])
                bounds = pa.py_buffer((offsets * 4).astype(np.int32))
                ids = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch([batch.column(0)[own], ids], ["doc_id", "ids"])
    return run


def _counted(end_id: int, by_document: bool):
    """Distinct pairs and their counts, per document or per slice of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slices(batch.column(1)):
                pairs = [_pairs(np.frombuffer(ids, "<u4"), end_id) for ids in batch.column(1)[own].to_pylist()]
                found = [np.unique(p, return_counts=True) for p in (pairs if by_document else [np.concatenate(pairs)])]
                names = batch.column(0)[own] if by_document else pa.nulls(1, pa.int64())
                yield pa.record_batch([names, pa.array([p for p, _ in found], pa.list_(pa.int64())),
                                       pa.array([n for _, n in found], pa.list_(pa.int64()))], ["doc_id", "pairs", "counts"])
    return run


def backoff_scores(documents: DataFrame, spec: str, spaced: bool, end_id: int, min_count: int = 2) -> DataFrame:
    """Score every whole text by the pair counts of all texts.

    Reads ``doc_id`` (BIGINT) and ``text``. Returns a row per document: ``doc_id``, ``n_tokens`` (with the end mark),
    ``log_score`` (sum of natural logarithms) and ``mean_log_score``. Pairs counted fewer than
    ``min_count`` times back off, so a document's own unique pairs do not speak for it. Null texts count
    as empty, rows without an id are left out, and rows with one id are scored
    together.
    """
    texts = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Both passes over the pairs read the stored ids, as encoding costs more than all else.
    encoded = materialise(texts.mapInArrow(_encoded(spec, spaced), "doc_id long, ids binary"))

    def pairs(by_document: bool) -> DataFrame:
        found = encoded.mapInArrow(_counted(end_id, by_document), "doc_id long, pairs array<long>, counts array<long>")
        return (found.select("doc_id", F.explode(F.arrays_zip("pairs", "counts")).alias("one"))
                .select("doc_id", F.col("one.pairs").alias("pair"), F.col("one.counts").alias("n")))

    counts = materialise(pairs(False).groupBy("pair").agg(F.sum("n").alias("n")))
    first, second = F.shiftright("pair", ID_BITS), F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    starts = counts.groupBy(first.alias("first")).agg(F.sum("n").alias("total"))
    shares = materialise(counts.where(F.col("n") >= min_count).withColumn("first", first).join(starts, "first")
                         .select("pair", F.log(F.col("n") / F.col("total")).alias("share")))
    tokens = counts.groupBy(second.alias("token")).agg(F.sum("n").alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 1
    # One row per entry of the tokenizer's vocabulary at most.
    tokens = materialise(tokens.select("token", F.log(BACKOFF * F.col("n") / total).alias("fallback")))
    return (pairs(True).withColumn("token", second).join(small_side(shares), "pair", "left")
            .join(small_side(tokens), "token").groupBy("doc_id")
            .agg(F.sum("n").alias("n_tokens"), F.sum(F.col("n") * F.coalesce("share", "fallback")).alias("log_score"))
            .withColumn("mean_log_score", F.col("log_score") / F.col("n_tokens")))
