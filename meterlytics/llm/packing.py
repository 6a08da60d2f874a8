"""Packing of tokenised documents into sequences of a fixed length.

Pieces are dealt out to groups of bounded size, and each group is packed
best-fit decreasing. A lower bound from dual feasible functions tells how many
sequences the group needs at least. Groups give up their emptiest sequences,
the more the further they are from the bound. The pieces of those are exchanged
between groups and packed again, until one group holds what is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.llm.shingles import slices
from meterlytics.llm.steps import materialise
from meterlytics.llm.tokens import encoder

GROUP_PIECES = 50_000
#: Text that a task tokenises at once: its arrays take some 35 times as much memory, next to the tokenizer's own.
ENCODED_BYTES = 2 << 20

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(spec: str, spaced: bool, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slices(batch.column(1), ENCODED_BYTES):
                ids, offsets = encoder(spec, spaced).encode(batch.column(1)[own])
                rows = []
                for doc, a, b in zip(batch.column(0)[own].to_pylist(), offsets[:-1], offsets[1:], strict=True):
                    data = ids[a:b].tobytes() + end_id.to_bytes(4, "little")
                    size = len(data) // 4
                    cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                    rows += [(doc, i, x, y - x, zlib.crc32(data[4 * x:4 * y]))
                             for i, (x, y) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), *[pa.int64()] * 3),
                                                    strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences needed, the best over a family of dual feasible functions.

    For a limit t up to half the capacity, a length over ``capacity - t`` counts as
    a whole sequence, one under t as nothing, and any other as itself.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, mass = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    limit = np.arange(1, capacity // 2 + 1)
    large = number[-1] - number[capacity - limit]
    middle = mass[capacity - limit] - mass[limit - 1]
    best = max([mass[-1], *(large * capacity + middle)])
    return int(-(-best // capacity))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing for lengths in descending order: each one's sequence and offset."""
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps, used = 0, 0
    places, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, size in enumerate(lengths.tolist()):
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            place = free[gap].pop()
            if not free[gap]:
                gaps &= ~(1 << gap)
        else:
            gap, place, used = capacity, used, used + 1
        places[i], offsets[i] = place, capacity - gap
        if gap > size:
            free[gap - size].append(place)
            gaps |= 1 << (gap - size)
    return places, offsets


def _pack(capacity: int, attempt: int, last: bool):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = rows["length"].to_numpy()
        places, offsets = best_fit(lengths, capacity)
        filled = np.bincount(places, lengths)
        excess = len(filled) - fewest_sequences(lengths, capacity)
        loose = np.zeros(len(filled), bool)
        if not last:
            loose[np.argsort(filled, kind="stable")[:min(4 * excess + 1, (len(filled) + 1) // 2)]] = True
        rows["sequence_id"] = ((attempt << 24) + key[0] << 24) + places
        rows["offset"], rows["loose"] = offsets, loose[places]
        return rows.drop(columns="group")
    return run


def pack_documents(documents: DataFrame, spec: str, spaced: bool, end_id: int, capacity: int = 1024) -> DataFrame:
    """Place every token of every document in sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` (BIGINT) and ``text``. A document is its text's ids and
    ``end_id``; only one longer than a sequence is cut, into full pieces after a
    first that may be shorter. Returns a row per piece: ``doc_id, piece, start,
    length, ids_crc32, sequence_id, offset``. A null or empty text is one token
    long. Rows without an id are left out; rows that repeat an id are packed each.
    """
    texts = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    todo = materialise(texts.mapInArrow(_pieces(spec, spaced, end_id, capacity), _PIECES))
    done, attempt = None, 0
    while True:
        groups = -(-todo.count() // GROUP_PIECES) or 1
        group = F.pmod(F.xxhash64("doc_id", "piece", F.lit(attempt)), F.lit(groups)).alias("group")
        packed = materialise(todo.select("*", group).groupBy("group").applyInPandas(
            _pack(capacity, attempt, groups == 1), _PIECES + ", sequence_id long, offset long, loose boolean"))
        settled = packed.where("NOT loose").drop("loose")
        done = settled if done is None else done.union(settled)
        if groups == 1:
            return done
        todo, attempt = packed.where("loose").select("doc_id", "piece", "start", "length", "ids_crc32"), attempt + 1
