"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents its predecessor kept and the folder of
the tables, and returns the documents it keeps, with unchanged columns; the last one
returns the packed pieces. ``run`` applies them in order and stores every stage's
result, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.mixing import mix_sources, mixed_documents
from meterlytics.llm.near_duplicates import near_duplicates
from meterlytics.llm.packing import pack_documents
from meterlytics.llm.quality_model import fit_quality_model, score_quality
from meterlytics.llm.queries import (
    END_ID, GOOD_SCORE, MIX_SHARE, MOST_REPEATS, SEQUENCE_TOKENS, SOURCE_WEIGHTS, table)
from meterlytics.llm.repeated_passages import remove_repeated_passages
from meterlytics.llm.steps import materialise, small_side
from meterlytics.llm.tokens import tokenizer_spec
from meterlytics.sources.storage import job_folder


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """One row of each id, with a text if any has one; rows without an id all stay.

    Only rows whose id repeats are grouped, so the other texts are not shuffled.
    """
    repeated = materialise(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"))
                           .where("n > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    repeated = small_side(repeated)
    row = F.max(F.struct("text", F.struct(*docs.columns).alias("row")))["row"].alias("row")
    first = materialise(docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(row).select("row.*"))
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(first)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject; all of them if none has a label to learn from."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality_model(docs, labels)
    if model is None:
        return docs
    return score_quality(docs, model, carry=docs.columns).where(F.col("score") >= GOOD_SCORE).select("carried.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates; one row of each id."""
    docs = one_row_per_id(docs)
    copies = materialise(near_duplicates(docs).where("doc_id != component_id").select("doc_id"))
    return docs.join(small_side(copies), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that documents with smaller ids hold; emptied ones go."""
    left = remove_repeated_passages(docs, carry=[c for c in docs.columns if c != "text"])
    left = left.where("n_removed < n_words OR n_words = 0").select("carried.*", "text")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the target mix of sources, a row per copy taken, shuffled within shards.

    Rows that repeat an id count once.
    """
    docs = one_row_per_id(docs)
    return mixed_documents(docs, mix_sources(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(docs, tokenizer_spec("byte_bpe_50k.json"), True, END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = table(spark, folder, "documents")
    root = posixpath.join(job_folder(spark, "corpus_pipeline", folder), uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(root, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
