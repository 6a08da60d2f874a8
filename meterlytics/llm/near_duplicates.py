"""Near-duplicate documents by one-permutation MinHash and star-shaped candidates.

1. A document is the set of its distinct word shingles. Documents with equal
   sets form one class, represented by its smallest id.
2. One pass over a class's shingle hashes fills all bins of its sketch: the
   hash range is cut into equal bins, each keeps its smallest hash, and an empty
   bin copies a full one that a fixed random sequence picks (optimal
   densification).
3. Runs of bins are hashed into buckets. Classes of one bucket are candidates,
   but only along a star around the member that meets most others over all its buckets,
   usually the text that the others were copied from. A bucket of n members gives n - 1
   pairs, never n^2, and the buckets of one group mostly share their centre.
4. Each set also has a parity sketch: a bit per hash value that its shingles flip. Two sketches
   differ in no more bits than the sets differ in shingles, so a pair whose sketches are
   too far apart is dropped without loss.
5. Candidates are confirmed on their full shingle sets, and connected components
   join the confirmed links. In buckets that still hold several components, the members outside
   the main one form further stars around other members of it.
6. What such stars miss is found exactly. Texts of buckets that still hold several
   components are joined on their rarest shingles: two sets of the wanted similarity always
   share one of them (prefix filter).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from meterlytics.llm.components import connected_components
from meterlytics.llm.shingles import window_hashes, word_hashes
from meterlytics.llm.steps import materialise, release_unused, small_side

BANDS = 24
BAND_ROWS = 5
PARITY_BITS = 1024
#: Further stars per bucket before the exact search, which they relieve.
STARS = 2
#: Cells in which shingles are counted to tell rare ones from common ones (a power of two).
CELLS = 1 << 20


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased text's word shingles.

    A text with fewer words than ``size`` is one shingle of all its words; one
    without words has none.
    """
    words = word_hashes(text, fold_case=True)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


@cache
def _fallbacks(bins: int) -> np.ndarray:
    """Random bins that an empty bin tries in turn; the same on every executor."""
    return np.random.default_rng(bins).integers(0, bins, (64, bins))


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Densified one-permutation MinHash of a non-empty, sorted set of hashes."""
    edges = np.arange(bins, dtype=np.uint64) * np.uint64(2**64 // bins)
    first = np.searchsorted(shingles, edges)
    full = np.append(first[1:], len(shingles)) > first
    source = np.arange(bins)
    empty, tries, attempt = np.flatnonzero(~full), _fallbacks(bins), 0
    while len(empty):
        # After each pass over the table the picks are shifted, so they never run out.
        turn, step = divmod(attempt, len(tries))
        picked = (tries[step][empty] + turn) % bins
        source[empty[full[picked]]] = picked[full[picked]]
        empty, attempt = empty[~full[picked]], attempt + 1
    return shingles[first[source]]


def bucket_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket key per band of ``rows`` bins."""
    numbered = sketch(shingles, bands * rows).reshape(bands, rows)
    numbered = np.column_stack([np.arange(bands, dtype=np.uint64), numbered])
    return window_hashes(numbered.ravel(), rows + 1)[::rows + 1]


def parity(shingles: np.ndarray) -> np.ndarray:
    """Parity sketch of a set, as 64-bit words."""
    flips = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def _fingerprints(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys, parities = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), size)
                counts.append(len(shingles))
                digests.append(xxh3_128_digest(shingles.tobytes()))
                keys.append(bucket_keys(shingles, bands, rows).view(np.int64) if len(shingles) else None)
                parities.append(parity(shingles) if len(shingles) else None)
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(keys, pa.list_(pa.int64())), pa.array(parities, pa.list_(pa.int64()))],
                                  ["doc_id", "n_shingles", "digest", "buckets", "parity"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [shingle_set(text.as_py(), size).view(np.int64) for text in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])
    return run


def _star_pairs(members: DataFrame, meetings: DataFrame) -> DataFrame:
    """Pair every member of a bucket with the one that has most ``meetings``.

    ``members``: bucket, doc_id; ``meetings``: doc_id, meetings.
    """
    centres = (members.join(meetings, "doc_id").groupBy("bucket")
               .agg(F.max(F.struct("meetings", "doc_id"))["doc_id"].alias("b")))
    return (members.join(centres, "bucket").where("doc_id != b")
            .select(F.col("doc_id").alias("a"), "b").distinct())


def _open_members(members: DataFrame) -> DataFrame:
    """Members ``bucket, doc_id, component`` of the buckets that hold several components."""
    mixed = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    return members.join(mixed, "bucket")


def _cross_pairs(members: DataFrame, attempt: int) -> DataFrame:
    """Pairs ``a, b`` of a bucket: every member outside its main component, with a random member of that."""
    parts = (members.groupBy("bucket", "component")
             .agg(F.count("*").alias("n"), F.min_by("doc_id", F.xxhash64("doc_id", "bucket", F.lit(attempt))).alias("b")))
    mains = parts.groupBy("bucket").agg(F.max(F.struct("n", "component", "b")).alias("main")).select("bucket", "main.component", "main.b")
    return (members.alias("m").join(mains.alias("c"), "bucket").where("m.component != c.component")
            .select(F.col("doc_id").alias("a"), "b").distinct())


def _rarest(counts: np.ndarray, percent: int):
    """Of each set, the rarest shingles, so many that similar sets share at least one.

    Sets of ``n`` shingles have ``percent`` of them in common with any similar set. In one order
    for all sets, the first of the common ones thus stands among the other shingles and one more.
    Any order is right; rare ones first give few candidates. A shingle alone in its cell is in no other set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked = []
            for shingles in batch.column(1):
                own = shingles.values.to_numpy()
                seen = counts[own & (CELLS - 1)]
                first = np.lexsort((own, seen))[:len(own) + 1 - -(-percent * len(own) // 100)]
                picked.append(own[first[seen[first] > 1]])
            yield pa.record_batch([batch.column(0), pa.array(picked, pa.list_(pa.int64()))], ["doc_id", "rarest"])
    return run


def _remaining_pairs(members: DataFrame, prints: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs ``a, b`` of different components among ``members`` that can be similar.

    Members outside a shingle's main component meet all others that have it among their rarest.
    """
    members = materialise(members.select("doc_id", "component").distinct().join(prints, "doc_id"))
    sets = sets.join(small_side(members.select("doc_id")), "doc_id", "left_semi")
    cells = (sets.select(F.explode("shingles").alias("shingle"))
             .groupBy(F.col("shingle").bitwiseAND(CELLS - 1).alias("cell")).agg(F.count("*").alias("n")).toArrow())
    counts = np.zeros(CELLS, np.int64)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    rarest = materialise(sets.select("doc_id", "shingles")
                         .mapInArrow(_rarest(counts, percent), "doc_id long, rarest array<long>")
                         .join(members.select("doc_id", "component"), "doc_id")
                         .select("doc_id", "component", F.explode("rarest").alias("shingle")))
    mains = (rarest.groupBy("shingle", "component").agg(F.count("*").alias("n"))
             .groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts"))
             .where("parts > 1").select("shingle", "main"))
    met = materialise(rarest.join(mains, "shingle").join(members.drop("component"), "doc_id"))
    a, b = met.where("component != main").alias("a"), met.alias("b")
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
                   & ((F.col("b.component") == F.col("b.main")) | (F.col("a.doc_id") < F.col("b.doc_id")))
                   & _possible("a.n_shingles", "a.parity", "b.n_shingles", "b.parity", percent))
            .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())


def _possible(size: str, parity: str, other_size: str, other_parity: str, percent: int) -> Column:
    """Whether set sizes and parity sketches allow the similarity."""
    apart = F.aggregate(F.zip_with(parity, other_parity, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                        lambda total, bits: total + bits)
    return ((100 * F.least(size, other_size) >= percent * F.greatest(size, other_size))
            & ((100 + percent) * apart <= (100 - percent) * (F.col(size) + F.col(other_size))))


def _possible_pairs(pairs: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that set sizes and parity sketches do not rule out."""
    for c in "ab":
        pairs = pairs.join(prints.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"{c}_size"),
                                         F.col("parity").alias(f"{c}_parity")), c)
    return pairs.where(_possible("a_size", "a_parity", "b_size", "b_parity", percent)).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose full shingle sets reach the similarity."""
    for c in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"{c}_set")), c)
    return (pairs.withColumns({"common": F.size(F.array_intersect("a_set", "b_set")),
                               "total": F.size("a_set") + F.size("b_set")})
            .where(100 * F.col("common") >= percent * (F.col("total") - F.col("common")))
            .drop("a_set", "b_set", "common", "total"))


def _relabelled(rows: DataFrame, column: str, groups: DataFrame) -> DataFrame:
    """``rows`` with the component that ``groups`` gives for the node in ``column``, if any."""
    labels = groups.select(F.col("node").alias(column), F.col("component").alias("_root"))
    return rows.join(labels, column, "left").withColumn(column, F.coalesce("_root", column)).drop("_root").select(*rows.columns)


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further ``links`` between their members."""
    merged = connected_components(_relabelled(_relabelled(links.select("a", "b"), "a", groups), "b", groups))
    return materialise(_relabelled(groups, "component", merged).union(merged))


def near_duplicates(documents: DataFrame, shingle_size: int = 5, similarity: float = 0.8,
                    bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Group documents whose shingle sets have at least the Jaccard ``similarity``.

    Reads ``doc_id`` (BIGINT) and ``text``. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (size of the document's set) and
    ``component_id``, the smallest id reachable over links. Documents with null,
    empty or blank text have no shingles and are linked with nothing. Rows
    without an id are left out; rows that repeat an id are linked like any other
    copies. With the default bands a pair at exactly 0.8 shares no bucket with a
    probability below 1 in 10,000.
    """
    percent = round(100 * similarity)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .where("doc_id IS NOT NULL")
    prints = materialise(texts.mapInArrow(_fingerprints(shingle_size, bands, band_rows),
                                          "doc_id long, n_shingles long, digest binary, buckets array<long>, "
                                          "parity array<long>"))
    classes = materialise(prints.where("n_shingles > 0").groupBy("digest")
                          .agg(F.min(F.struct("doc_id", "n_shingles", "buckets", "parity")).alias("first"))
                          .select("digest", "first.*"))
    members = classes.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialise(members.join(shared, "bucket"))
    meetings = materialise(members.groupBy("doc_id").agg(F.sum("n").alias("meetings")))
    members = members.select("bucket", "doc_id", F.col("doc_id").alias("component"))
    sets = materialise(texts.join(small_side(meetings.select("doc_id")), "doc_id", "left_semi")
                       .dropDuplicates(["doc_id"])
                       .mapInArrow(_sets(shingle_size), "doc_id long, shingles array<long>"))

    sketches = classes.select("doc_id", "n_shingles", "parity")
    links = _confirmed(_possible_pairs(_star_pairs(members, meetings), sketches, percent), sets, percent)
    groups = connected_components(links)
    for attempt in range(STARS):
        members = materialise(_open_members(_relabelled(members, "component", groups)))
        pairs = _possible_pairs(_cross_pairs(members, attempt), sketches, percent)
        groups = _joined(groups, _confirmed(pairs, sets, percent))
    release_unused(documents.sparkSession)
    members = _open_members(_relabelled(members, "component", groups))
    groups = _joined(groups, _confirmed(_remaining_pairs(members, sketches, sets, percent), sets, percent))
    labels = (classes.join(groups, classes.doc_id == groups.node, "left")
              .select("digest", F.coalesce("component", "doc_id").alias("component_id")))
    return (prints.join(labels, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
