"""Corpus jobs: one function per job, taking a session and the folder of the tables."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.divergence import quality_rules
from meterlytics.llm.infilling import rearrange_for_infilling, restore_texts
from meterlytics.llm.language_model import backoff_scores
from meterlytics.llm.mixing import mix_sources
from meterlytics.llm.near_duplicates import near_duplicates
from meterlytics.llm.packing import pack_documents
from meterlytics.llm.quality_model import fit_quality_model, score_quality
from meterlytics.llm.repeated_passages import remove_repeated_passages
from meterlytics.llm.token_files import token_index, write_token_files
from meterlytics.llm.tokens import tokenizer_spec
from meterlytics.llm.toxic_spans import fit_toxicity_model, score_toxicity
from meterlytics.llm.vector_search import top_k
from meterlytics.llm.whitening import fit_whitening, whiten
from meterlytics.sources.storage import job_folder

SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS = (3, 1, 2), 1.5, 2.0
GOOD_SCORE, TOXIC_SCORE = 0.7, 0.7
SEQUENCE_TOKENS = 1024
END_ID = 2
WHITENED_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                   "identity_error double")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product, in steps of 1/64 per component."""
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 64).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = table(spark, folder, "embeddings").where(finite).select("vec_id", steps.alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20).withColumn("score", F.col("score").cast("long"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at 150% of the corpus, and which shard gets each copy."""
    mix = mix_sources(table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles; the smallest id of each stays."""
    groups = near_duplicates(table(spark, folder, "documents"), shingle_size=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def quality_filtered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length, repetition and divergence of every document, and whether the rules keep it."""
    return quality_rules(table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once 13-word passages of documents with smaller ids are removed."""
    kept = remove_repeated_passages(table(spark, folder, "documents"), window=13)
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.coalesce(words, F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to ORC files and read back where each document's stand."""
    path = posixpath.join(job_folder(spark, "token_files", folder), uuid.uuid4().hex)
    write_token_files(table(spark, folder, "documents"), path, tokenizer_spec("word_bpe_49k.json"), False, END_ID)
    return token_index(spark, path)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out quarter of the labels."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out")
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(documents, fit_quality_model(documents, labels))
    return scores.select("carried.doc_id", "score").select("doc_id", held_out, "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 1,024 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_spec("byte_bpe_50k.json"), True, END_ID,
                          SEQUENCE_TOKENS)


def likely_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under the token-pair counts of the whole corpus."""
    return backoff_scores(table(spark, folder, "documents"), tokenizer_spec("word_bpe_49k.json"), False, END_ID)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and its toxic words, from a model that never saw the held-out third of the labels."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out")
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = score_toxicity(documents, fit_toxicity_model(documents, labels))
    return (scores.select("carried.doc_id", "score", "spans")
            .select("doc_id", held_out, "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "spans"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged for infilling, half of them suffix first, and checksums of the results and of the texts read back."""
    rows = rearrange_for_infilling(table(spark, folder, "documents"), seed=7, percent=100, suffix_first=50)
    rows = rows.select("carried.doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "text",
                       F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"))
    back = restore_texts(rows, [c for c in rows.columns if c != "text"])
    return back.select("carried.*", F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of every embedding, in steps of 1/1024 per entry."""
    steps = F.transform(F.col("embedding").cast("array<double>"),
                        lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 1024).cast("double") + 100_000))
    rows, whitening = fit_whitening(table(spark, folder, "embeddings").select("vec_id", steps.alias("vector")))
    if whitening is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    # Whole numbers, so that the distance from the mean is exact; null where it exceeds a BIGINT.
    sums = F.lit([int(s) for s in whitening.sums])
    apart = F.zip_with(F.col("vector").cast("array<bigint>"), sums, lambda x, s: (x * whitening.count - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    rows = rows.withColumn("deviation", deviation.try_cast("bigint"))
    explained = F.lit([float(v / whitening.total) for v in whitening.variances])
    return (whiten(rows, whitening, ["vec_id", "deviation"])
            .select("carried.*", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(whitening.count).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(whitening.identity_error).alias("identity_error")))
