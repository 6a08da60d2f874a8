"""Mixing document sources to target weights.

1. Each source's target follows from its weight, and stops at a multiple of its size.
2. Documents of a source fall at random into many blocks. A source's quota is an exact
   number of block draws: whole passes over all blocks, and further blocks in a
   random order while they fit the target.
3. A splitting tree deals the quotas out to output shards. At every node, a
   multivariate hypergeometric draw says how many of each source's blocks go left.
4. A shard takes the next blocks of each source's random order, so shards never share
   a draw, and shuffles its documents on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.llm.steps import materialise

BLOCKS = 1024
#: Words that an output shard should hold, and the most shards; a larger mix has larger shards.
SHARD_WORDS, MOST_SHARDS = 1 << 23, 1 << 16
BROADCAST_ROWS = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float,
                   most: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, get the repeating ``weights`` and share
    ``share`` times all words. None gets over ``most`` times its own size; what
    that leaves over is shared again by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), order, {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] > most * sizes[s] * total]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal out each source's block draws to ``shards`` (a power of two): a row per shard."""
    if shards == 1:
        return quotas[None, :]
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) // 2, method="marginals")
    return np.vstack([split_quotas(part, shards // 2, rng) for part in (left, quotas - left)])


def _draws(targets: dict[str | None, float], totals: dict[str | None, int]) -> Callable:
    """For one source's blocks, how often each is drawn and its place in the random order."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        source = rows["source"].iloc[0]
        source = None if pd.isna(source) else source
        passes = int(targets[source] // totals[source]) if totals[source] else 0
        left = targets[source] - passes * totals[source]
        rows = rows.sort_values(["turn", "block"], ignore_index=True)
        extra = np.zeros(len(rows), np.int64)
        for i, words in enumerate(rows["words"].tolist()):
            if 0 < words <= left:
                extra[i], left = 1, left - words
        copies = passes + extra
        rows["copies"], rows["first_draw"] = copies, np.cumsum(copies) - copies
        return rows[["source", "block", "copies", "first_draw"]]
    return run


def _shards(ends: dict[str | None, np.ndarray]) -> Callable:
    """The shard of each draw of a block; ``ends`` says where a source's shards end in its order of draws."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["shards"] = [np.searchsorted(ends[None if pd.isna(s) else s], np.arange(d, d + n), "right").tolist()
                              for s, d, n in zip(rows["source"], rows["first_draw"], rows["copies"], strict=True)]
            yield rows[["source", "block", "shards"]]
    return run


def mix_sources(documents: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """Say how often each document is taken, and into which output shards.

    Reads ``doc_id`` (BIGINT), ``text`` and ``source``. Returns a row per input row
    with an id: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words
    to take from its source) and ``shards``, an array with one shard per copy
    taken. Null sources form a source of their own. Texts without words have size
    0 and are taken only in whole passes. One row per source reaches the driver. The same
    input and seed give the same mix.
    """
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)).cast("long")
    sized = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                         F.col("source").cast("string").alias("source"),
                                                         size.alias("size"))
    sized = materialise(sized)
    totals = {r["source"]: r["words"] for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    shards = min(MOST_SHARDS, 1 << (int(share * sum(totals.values())) // SHARD_WORDS).bit_length())
    targets = source_targets(totals, weights, share, most)
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(max(BLOCKS, 16 * shards))).alias("block")
    blocks = (sized.select("source", block, "size").groupBy("source", "block").agg(F.sum("size").alias("words"))
              .withColumn("turn", F.xxhash64("source", "block", F.lit(seed + 1))))
    drawn = materialise(blocks.groupBy("source").applyInPandas(
        _draws(targets, totals), "source string, block long, copies long, first_draw long"))
    quotas = {r["source"]: r["n"] for r in drawn.groupBy("source").agg(F.sum("copies").alias("n")).collect()}
    order = sorted(quotas, key=lambda s: (s is None, s or ""))
    dealt = split_quotas(np.array([quotas[s] for s in order], np.int64), shards, np.random.default_rng(seed))
    ends = {s: np.cumsum(dealt[:, i]) for i, s in enumerate(order)}
    sources = documents.sparkSession.createDataFrame(
        [(s, totals[s], float(targets[s])) for s in order], "name string, source_size long, target double")
    blocks = drawn.mapInPandas(_shards(ends), "source string, block long, shards array<int>")
    places = (blocks.join(sources, F.col("source").eqNullSafe(F.col("name")))
              .select("name", F.col("block").alias("own_block"), "source_size", "target", "shards"))
    if len(order) * max(BLOCKS, 16 * shards) <= BROADCAST_ROWS:
        places = F.broadcast(places)
    return (sized.select("*", block)
            .join(places, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("own_block")))
            .select("doc_id", "source", "size", "source_size", "target", "shards"))


def mixed_documents(documents: DataFrame, mix: DataFrame, seed: int = 0) -> DataFrame:
    """The mix's documents, a row per copy with all their columns, shuffled within each shard.

    ``mix`` is what ``mix_sources`` returned for the same documents, whose ids must be distinct.
    """
    copies = mix.select(F.col("doc_id").alias("_mixed_id"), F.posexplode("shards").alias("_copy", "_shard"))
    turn = F.xxhash64("_mixed_id", "_copy", F.lit(seed))
    return (documents.join(copies, F.col("doc_id") == F.col("_mixed_id"))
            .repartition("_shard").sortWithinPartitions("_shard", turn).select(*(documents[c] for c in documents.columns)))
