"""Where jobs keep the tables, models and checkpoints they write.

Outputs live under the folder the session names in ``spark.checkpoint.dir``,
which on a cluster is a shared file system every executor can reach. A
session without that setting gets a fresh temporary folder only when it runs
in local mode; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics import __version__

PACKAGE_FOLDER = "meterlytics"

#: Folders in which the copies of a stored table take turns.
COPIES = ("a", "b")


def storage_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="meterlytics-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")


def dataset_tag(folder: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    clean = folder.rstrip("/")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{posixpath.basename(clean) or 'data'}-{digest}"


def input_version(spark: SparkSession, path: str) -> str:
    """Short name for a table's present files: it changes when files are added, removed or rewritten.

    Only the file listing is read, as a distributed table of one row per file.
    """
    files = spark.read.format("binaryFile").load(path)
    state = files.agg(F.count("*"), F.sum("length"), F.max("modificationTime").cast("long"),
                      F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr(tuple(state)).encode("utf-8")).hexdigest()[:12]


@dataclass(frozen=True)
class StoredCopy:
    """A complete copy of a stored table: its ``path``, its ``number`` in the order of writing, and what it was made from."""

    path: str
    number: int
    version: str


def _copy(spark: SparkSession, path: str) -> StoredCopy | None:
    try:
        row = spark.read.schema("number bigint, version string").json(f"{path}/complete").first()
    except AnalysisException:
        return None
    return row and StoredCopy(f"{path}/rows", row["number"], row["version"])


def _complete(spark: SparkSession, path: str, rows: list[tuple[int, str]]) -> None:
    spark.createDataFrame(rows, "number bigint, version string").coalesce(1).write.mode("overwrite").json(f"{path}/complete")


def stored_copy(spark: SparkSession, path: str) -> StoredCopy | None:
    """The newest complete copy that ``replace_table`` wrote to ``path``, if there is one."""
    return max(filter(None, (_copy(spark, f"{path}/{side}") for side in COPIES)), key=lambda c: c.number, default=None)


def replace_table(spark: SparkSession, path: str, rows: DataFrame, version: str = "") -> DataFrame:
    """Store ``rows`` as Parquet in place of the earlier copy at ``path``, and read them back.

    Two copies take turns. Readers stay on the earlier one until the new one is complete, so a stopped
    write loses nothing, and jobs that still read the earlier one can end. The next
    write replaces it.
    """
    last = stored_copy(spark, path)
    side = f"{path}/{COPIES[last is not None and last.path == f'{path}/{COPIES[0]}/rows']}"
    _complete(spark, side, [])
    rows.write.mode("overwrite").parquet(f"{side}/rows")
    _complete(spark, side, [(last.number + 1 if last else 1, version)])
    return spark.read.parquet(f"{side}/rows")


def job_folder(spark: SparkSession, job: str, data_folder: str) -> str:
    """Folder for one job's outputs over one input folder.

    The package version is part of the path: stream checkpoints, merge
    manifests and stored models written by another version are never resumed.
    """
    return posixpath.join(storage_root(spark), PACKAGE_FOLDER, __version__, job, dataset_tag(data_folder))
