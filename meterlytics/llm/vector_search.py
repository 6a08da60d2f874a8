"""Exact top-k search by inner product on a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it, which cuts the
space into annuli around the pivots. Each annulus knows its distance range and its
largest norm. By the triangle inequality no vector of an annulus can score above a
bound. A query first searches the annuli of its own pivot, then the others in falling
order of their bounds, a few at a time. Every step raises the score of its k-th best
hit, and the search stops once no further bound reaches that score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlytics.llm.steps import materialise

BLOCK_VECTORS = 2048
QUERY_BLOCK = 512
MOST_PIVOTS = 256
RINGS = 4
#: Annuli that a query searches first beyond its own pivot's; each further step takes twice as many as all before.
FIRST_ANNULI = 4


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _keys(pivots: np.ndarray):
    """Each vector's nearest pivot, distance to it, and norm."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                rows = _matrix(part.column(1), pivots.shape[1])
                nearest = np.argmax(2 * rows @ pivots.T - (pivots ** 2).sum(axis=1), axis=1)
                yield pa.record_batch([*part.columns, pa.array(nearest.astype(np.int32)),
                                       pa.array(np.linalg.norm(rows - pivots[nearest], axis=1)),
                                       pa.array(np.linalg.norm(rows, axis=1))],
                                      ["vec_id", "vector", "pivot", "distance", "norm"])
    return run


def _best(width: int, k: int):
    """Score a block of queries against a block of vectors and keep each query's best ``k``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                asked, held = one.column(0).flatten(), one.column(1).flatten()
                query_ids, ids = asked.field("query_id").to_numpy(), held.field("vec_id").to_numpy()
                least = asked.field("least").to_numpy()
                scores = _matrix(asked.field("vector"), width) @ _matrix(held.field("vector"), width).T
                found = []
                for i, own in enumerate(scores):
                    fit = np.flatnonzero((own >= least[i]) & (ids != query_ids[i]))
                    if len(fit) > k:
                        fit = fit[own[fit] >= np.partition(own[fit], -k)[-k]]
                    fit = fit[np.lexsort((ids[fit], -own[fit]))[:k]]
                    found.append((np.full(len(fit), query_ids[i]), ids[fit], own[fit]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                      ["query_id", "vec_id", "score"])
    return run


def _search(queries: DataFrame, blocks: DataFrame, width: int, k: int) -> DataFrame:
    """Best hits of ``queries`` (``query_id, vector, least, cell``) in the blocks of their cells."""
    part = F.pmod(F.xxhash64("query_id"), F.lit(1 << 30))
    counts = queries.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("parts"))
    asked = (queries.join(counts, "cell").groupBy("cell", F.pmod(part, F.col("parts")).alias("part"))
             .agg(F.collect_list(F.struct("query_id", "vector", "least")).alias("asked")))
    hits = asked.join(blocks, "cell").select("asked", "held").mapInArrow(
        _best(width, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)


def score_bounds(rows: np.ndarray, pivots: np.ndarray, cells: dict[str, np.ndarray]) -> np.ndarray:
    """For each of ``rows`` and each annulus, a score that no vector of the annulus exceeds.

    ``cells`` holds the annuli's ``pivot``, ``near`` and ``far`` distance from it, and largest ``norm``. A slack
    that grows with the norms covers rounding, so vectors that tie with a bound are never lost.
    """
    pivot, near, far, norm = (cells[c] for c in ("pivot", "near", "far", "norm"))
    length, size = np.linalg.norm(rows, axis=1, keepdims=True), np.linalg.norm(pivots, axis=1)
    products, squares = rows @ pivots.T, length ** 2 + size ** 2
    low, high = (np.sqrt(np.maximum(squares * (1 + slack) - 2 * products, 0))[:, pivot] for slack in (-1e-11, 1e-11))
    least = np.maximum(np.maximum(near - high, low - far), 0)
    # |q - x| >= least gives q.x <= (|q|^2 + |x|^2 - least^2) / 2; also q.x = q.p + q.(x - p).
    bound = np.minimum((length ** 2 + norm ** 2 - least ** 2) / 2, products[:, pivot] + length * far)
    return np.minimum(bound, length * norm) + 1e-9 * (length + norm + size[pivot]) ** 2


def _next_annuli(pivots: np.ndarray, known: list, start: int, stop: int):
    """Each query's annuli from place ``start`` to ``stop`` in falling order of their bounds, if they can still hold a hit."""
    cells = {c: np.array([r[c] for r in known]) for c in ("pivot", "near", "far", "norm", "cell")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(first, QUERY_BLOCK)
                bound = score_bounds(_matrix(part.column(1), pivots.shape[1]), pivots, cells)
                bound[cells["pivot"] == part.column(3).to_numpy()[:, None]] = -np.inf
                order = np.argsort(-bound, axis=1, kind="stable")[:, start:stop]
                bound = np.take_along_axis(bound, order, axis=1)
                which, place = np.nonzero((bound >= part.column(2).to_numpy()[:, None]) & (bound > -np.inf))
                picked = part.select([0, 1, 2]).take(pa.array(which))
                yield pa.record_batch([*picked.columns, pa.array(cells["cell"][order[which, place]].astype(np.int32))],
                                      ["query_id", "vector", "least", "cell"])
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """Every query's ``k`` vectors with the highest inner product, ties to the smaller id.

    ``vectors`` and ``queries``: ``vec_id`` (BIGINT) and ``vector`` (numbers). A query never finds its
    own id. Repeated rows of ``vectors`` count as vectors of their own. Rows with a null id or vector, or with a null or non-finite component, take no part;
    missing components of shorter vectors count as 0. Returns ``query_id, rank``
    (from 1), ``vec_id, score``, fewer than ``k`` rows only where there are fewer vectors.
    Scores are exact for whole numbers below 2^53. Up to ``MOST_PIVOTS`` pivots
    are picked by a hash of their id; all vectors are indexed.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & finite)

    size = usable(vectors).agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 1, usable(queries).agg(F.max(F.size("vector"))).first()[0] or 1)

    def padded(rows: DataFrame) -> DataFrame:
        zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
        return usable(rows).withColumn("vector", F.concat("vector", zeros))

    chosen = (padded(vectors).orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id")
              .limit(min(MOST_PIVOTS, 1 + size["n"] // (RINGS * BLOCK_VECTORS))).collect())
    pivots = np.array([r["vector"] for r in chosen]).reshape(-1, width) if chosen else np.zeros((1, width))
    schema = "vec_id long, vector array<double>, pivot int, distance double, norm double"
    keyed = materialise(padded(vectors).mapInArrow(_keys(pivots), schema))
    cuts = keyed.groupBy("pivot").agg(F.percentile_approx("distance", [i / RINGS for i in range(1, RINGS)]).alias("cuts"))
    ring = F.size(F.filter("cuts", lambda c: c < F.col("distance")))
    placed = keyed.join(F.broadcast(cuts), "pivot").withColumn("cell", F.col("pivot") * RINGS + ring)
    cells = placed.groupBy("cell", "pivot").agg(F.min("distance").alias("near"), F.max("distance").alias("far"),
                                                F.max("norm").alias("norm"), F.count("*").alias("n"))
    # At most MOST_PIVOTS * RINGS rows.
    known = cells.collect()
    sizes = vectors.sparkSession.createDataFrame(
        [(r["cell"], -(-r["n"] // BLOCK_VECTORS)) for r in known], "cell int, parts long")
    blocks = materialise(
        placed.join(F.broadcast(sizes), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("held")).select("cell", "held"))

    asked = padded(queries).mapInArrow(_keys(pivots), schema).select(F.col("vec_id").alias("query_id"), "vector", "pivot")
    asked = materialise(asked.dropDuplicates(["query_id"]))
    home = asked.withColumn("least", F.lit(float("-inf"))).withColumn(
        "cell", F.explode(F.sequence(F.col("pivot") * RINGS, F.col("pivot") * RINGS + RINGS - 1)))
    best = materialise(_search(home, blocks, width, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    start, stop = 0, FIRST_ANNULI
    while start < len(known):
        reached = best.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
        rest = materialise(asked.join(reached, "query_id", "left")
                           .select("query_id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least"), "pivot")
                           .mapInArrow(_next_annuli(pivots, known, start, stop),
                                       "query_id long, vector array<double>, least double, cell int"))
        if rest.isEmpty():
            break
        best = materialise(_search(rest, blocks, width, k).union(best).withColumn("rank", rank).where(F.col("rank") <= k))
        start, stop = stop, 3 * stop
    return best.select("query_id", "rank", "vec_id", "score")
