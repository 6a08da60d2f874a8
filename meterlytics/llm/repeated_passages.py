"""Removal of passages that repeat across documents, on a de Bruijn graph of words.

Every run of ``window`` consecutive words is an edge of the graph. An edge that
starts in several documents belongs to its smallest document; everywhere else
its words are removed.

1. Edges are dealt out by their anchor, the five-word run inside the edge with
   the smallest hash. Equal edges have equal anchors, and neighbouring edges
   mostly share theirs, so a whole run of edges travels as one row.
2. Within an Arrow batch, a run that an earlier document repeats word for word is
   settled at once. A passage found in a third of all documents thus reaches
   the shuffle once per batch, not once per document.
3. Edges that meet at their anchor get the coordinates of their first
   occurrence. Neighbours whose own and first coordinates advance together form
   an unbranched path and are compacted into one span.
4. The spans are joined to the documents, which drop the covered words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.llm.shingles import mix, slices, window_hashes, word_hashes
from meterlytics.llm.steps import SMALL_ROWS, materialise

ANCHOR_WORDS = 5
EDGE_BYTES = 7

_PIECE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")

_RUN_SCHEMA = ("anchor long, doc_id long, start int, n_edges int, edges binary, "
               "source_id long, source_start int")


def edge_runs(ids: np.ndarray, texts: list[str | None], window: int) -> pa.RecordBatch:
    """Runs of consecutive edges with one anchor, for documents in ascending id order."""
    words = [word_hashes(text) for text in texts]
    sizes = np.array([len(w) for w in words])
    ends = np.repeat(np.cumsum(sizes), sizes)
    offsets = np.repeat(np.cumsum(sizes) - sizes, sizes)
    document = np.repeat(np.arange(len(texts)), sizes)
    flat = np.concatenate(words) if words else np.empty(0, np.uint64)
    edges = window_hashes(flat, window)
    at = np.flatnonzero(np.arange(len(edges)) + window <= ends[:len(edges)])
    anchor_words = min(ANCHOR_WORDS, window)
    anchors = window_hashes(flat, anchor_words)
    span = window - anchor_words + 1
    if len(at):
        place = np.lib.stride_tricks.sliding_window_view(anchors, span).argmin(axis=1)[at] + at
    else:
        place = at
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(place) != 0)
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(at)))
    head, tail = at[first], at[first] + counts - 1
    # The first and the last edge together hold every word of the run.
    content = mix(edges[head] + mix(edges[tail] + counts.astype(np.uint64)))
    _, seen, which = np.unique(content, return_index=True, return_inverse=True)
    source = seen[which]
    owner, source_owner = ids[document[head]], ids[document[head[source]]]
    settled = source_owner < owner
    packed = np.ascontiguousarray(edges[at]).view(np.uint8).reshape(-1, 8)[:, :EDGE_BYTES]
    packed = packed[~np.repeat(settled, counts)]
    limits = np.concatenate([[0], np.cumsum(np.where(settled, 0, counts) * EDGE_BYTES)]).astype(np.int32)
    data = pa.Array.from_buffers(pa.binary(), len(head),
                                 [None, pa.py_buffer(limits), pa.py_buffer(np.ascontiguousarray(packed))])
    start = head - offsets[head]
    # Settled runs need no partner: any spread-out key will do.
    key = np.where(settled, mix(owner.astype(np.uint64) + start.astype(np.uint64)), anchors[place[first]])
    return pa.record_batch([
        pa.array(key.view(np.int64)), pa.array(owner), pa.array(start.astype(np.int32)),
        pa.array(counts.astype(np.int32)), data, pa.array(source_owner, mask=~settled),
        pa.array(start[source].astype(np.int32), mask=~settled)],
        ["anchor", "doc_id", "start", "n_edges", "edges", "source_id", "source_start"])


def _runs(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slices(batch.column(1)):
                part = batch.slice(own.start, own.stop - own.start).sort_by("doc_id")
                yield edge_runs(part.column(0).to_numpy(), part.column(1).to_pylist(), window)
    return run


def repeated_spans(documents: DataFrame, window: int = 13) -> DataFrame:
    """Stretches of a document that a document with a smaller id holds word for word.

    Reads ``doc_id`` (BIGINT) and ``text``. Returns ``doc_id``, ``start`` (first
    word), ``n_words``, and ``source_id``, ``source_start`` of the same words.
    Longer stretches may come in several overlapping spans.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .where("doc_id IS NOT NULL")
    runs = texts.mapInArrow(_runs(window), _RUN_SCHEMA).repartition("anchor")
    meeting = (runs.withColumn("n_meeting", F.count("*").over(Window.partitionBy("anchor")))
               .where("n_meeting > 1 OR source_id IS NOT NULL"))
    cut = F.expr(f"CASE WHEN source_id IS NULL THEN transform(sequence(0, n_edges - 1), "
                 f"i -> substring(edges, i * {EDGE_BYTES} + 1, {EDGE_BYTES})) END")
    single = meeting.select("anchor", "doc_id", "start", "n_edges", "source_id", "source_start",
                            F.posexplode_outer(cut).alias("step", "edge"))
    first = F.min(F.struct("doc_id", (F.col("start") + F.col("step")).alias("start"))) \
        .over(Window.partitionBy("anchor", "edge"))
    known = F.col("source_id").isNotNull()
    placed = (single.withColumn("first", F.when(~known, first))
              .where(known | (F.col("first.doc_id") < F.col("doc_id")))
              .select("anchor", "doc_id", (F.col("start") + F.coalesce("step", F.lit(0))).alias("start"),
                      F.when(known, F.col("n_edges")).otherwise(1).alias("n_edges"),
                      F.coalesce("source_id", "first.doc_id").alias("source_id"),
                      F.coalesce("source_start", "first.start").alias("source_start")))
    shift = (F.col("start") - F.col("source_start")).alias("shift")
    return (placed.groupBy("anchor", "doc_id", "source_id", shift)
            .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("n_edges")).alias("stop"),
                 # A set, as rows that repeat a document bring the same parts again.
                 F.collect_set(F.struct("start", "n_edges")).alias("parts"))
            .withColumn("whole", F.struct("start", (F.col("stop") - F.col("start")).alias("n_edges")))
            .withColumn("n_edges", F.aggregate("parts", F.lit(0), lambda total, part: total + part["n_edges"]))
            # A path that comes back to its anchor leaves gaps: keep its parts apart.
            .withColumn("part", F.explode(F.when(F.col("whole.n_edges") == F.col("n_edges"), F.array("whole"))
                                          .otherwise(F.col("parts"))))
            .select("doc_id", "part.start", (F.col("part.n_edges") + window - 1).cast("int").alias("n_words"),
                    "source_id", (F.col("part.start") - F.col("shift")).alias("source_start")))


def cut_words(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """Drop the words that ``(start, n_words)`` spans cover, with the white space after them."""
    data = text.encode("utf-8")
    pieces = _PIECE.findall(data)
    keep = np.ones(len(pieces), bool)
    for start, size in spans:
        keep[start:start + size] = False
    lead = data[:len(data) - sum(map(len, pieces))]
    return (lead + b"".join(np.array(pieces, object)[keep])).decode("utf-8"), int((~keep).sum())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, starts, sizes in zip(*(c.to_pylist() for c in batch.columns[1:4]), strict=True):
            counts.append(len((text or "").encode("utf-8").split()))
            text, n = cut_words(text, list(zip(starts, sizes, strict=True))) if starts else (text, 0)
            texts.append(text)
            removed.append(n)
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                               pa.array(removed, pa.int64()), batch.column(4)],
                              ["doc_id", "text", "n_words", "n_removed", "carried"])


def remove_repeated_passages(documents: DataFrame, window: int = 13, carry: list[str] | None = None) -> DataFrame:
    """Remove every word covered by ``window`` words that also start in a document with a smaller id.

    Reads ``doc_id`` (BIGINT) and ``text``. Returns one row per input row with an
    id: ``doc_id``, ``text`` without the repeated words, ``n_words`` before the
    removal, ``n_removed``, and a struct ``carried`` with the columns named in ``carry``
    (``doc_id`` by default). Windows are judged on the input, so all copies but the one with the smallest id lose a passage.
    Null and blank texts stay as they are. Rows with equal ids count as one
    document and do not cost each other any words.
    """
    spans = materialise(repeated_spans(documents, window).groupBy("doc_id")
                        .agg(F.collect_list("start").alias("starts"), F.collect_list("n_words").alias("sizes")))
    texts = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.struct(*(carry or ["doc_id"])).alias("carried"))
    columns = ["doc_id", "text", "starts", "sizes", "carried"]
    if spans.count() > SMALL_ROWS:
        joined = texts.join(spans, "doc_id", "left").select(*columns)
    else:
        # Only texts that lose words are shuffled.
        losing = F.broadcast(spans.select("doc_id"))
        whole = texts.join(losing, "doc_id", "left_anti").withColumns(
            {c: F.lit(None).cast("array<int>") for c in ("starts", "sizes")})
        joined = texts.join(losing, "doc_id", "left_semi").join(spans, "doc_id").select(*columns).union(whole.select(*columns))
    kind = texts.schema["carried"].dataType.simpleString()
    return joined.mapInArrow(_cut, f"doc_id long, text string, n_words long, n_removed long, carried {kind}")
