"""Token ids of documents as ORC files, in document order.

Ids are integer columns, which ORC run-length encodes in stripes. A row index
and a Bloom filter on the document id let a reader skip stripes, and every
stripe can be read by a task of its own. A document's place in the whole
sequence of ids follows from the files' totals and the rows before it in its file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlytics.llm.shingles import slices
from meterlytics.llm.tokens import encoder

STRIPE_BYTES = 16 << 20


def _encode(spec: str, spaced: bool, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slices(batch.column(1)):
                ids, offsets = encoder(spec, spaced).encode(batch.column(1)[own])
                ids = np.insert(ids, offsets[1:], end_id).view(np.int32)
                offsets = (offsets + np.arange(len(offsets))).astype(np.int32)
                yield pa.record_batch([batch.column(0)[own], pa.array(np.diff(offsets)),
                                       pa.ListArray.from_arrays(offsets, ids)], ["doc_id", "n_tokens", "ids"])
    return run


def write_token_files(documents: DataFrame, path: str, spec: str, spaced: bool, end_id: int) -> None:
    """Encode ``doc_id``, ``text`` and write ids to ORC files under ``path``, in ascending id order.

    ``spec`` is the text of a tokenizer file; ``spaced`` says whether white space
    belongs to its tokens. Every document ends with ``end_id``, so a null or empty
    text is one token long. Rows without an id are left out. Existing files
    are never replaced.
    """
    ordered = (documents.where("doc_id IS NOT NULL")
               .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(_encode(spec, spaced, end_id), "doc_id long, n_tokens int, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", STRIPE_BYTES)
     .option("compression", "zstd").orc(path))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(1)
        values, offsets = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.record_batch([batch.column(0), pa.array(sums, pa.int64()), batch.column(2), batch.column(3)],
                              ["doc_id", "ids_crc32", "n_tokens", "file"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows: ``doc_id, n_tokens, ids`` and the ``file`` that holds them."""
    return spark.read.orc(path).select("doc_id", "n_tokens", "ids", F.col("_metadata.file_path").alias("file"))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids stand: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` covers the
    ids as little-endian unsigned 32-bit integers.
    """
    rows = read_token_files(spark, path)
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    # One row per file meets in this window, not one per document.
    before = F.sum("total").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    sums = rows.select("doc_id", "ids", "n_tokens", "file") \
        .mapInArrow(_checksums, "doc_id long, ids_crc32 long, n_tokens int, file string")
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id", "ids_crc32")
                                    .rowsBetween(Window.unboundedPreceding, -1))
    return (sums.withColumn("inside", F.coalesce(inside, F.lit(0))).join(files, "file")
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"),
                    F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32"))
