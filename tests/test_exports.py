"""Export ingestion, schema report and featured readings from exports."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from meterlytics.plans import exports as X
from meterlytics.sources import exports as parse
from meterlytics.sources.storage import job_folder
from meterlytics.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root, duck_for


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    con = duck_for(folder)
    assert_same_rows(X.ingest_meter_exports(spark, folder), con, X.INGEST_METER_EXPORTS_SQL)
    assert_same_rows(X.export_schema_report(spark, folder), con, X.EXPORT_SCHEMA_REPORT_SQL)
    assert_same_rows(X.featured_from_exports(spark, folder), con, X.FEATURED_FROM_EXPORTS_SQL)


def test_report_lines_add_up(spark, sf001):
    report = X.export_schema_report(spark, sf001)
    lines = spark.read.parquet(os.path.join(sf001, "export_lines.parquet")).groupBy("file_name").agg(
        F.countDistinct("line_no").alias("n"))
    bad = report.join(lines, "file_name").where(
        F.col("data_lines") + F.col("quarantined_lines") + F.col("has_header").cast("int") != F.col("n"))
    assert bad.count() == 0


def test_quarantine_reasons_and_resume(spark, sf001):
    out = job_folder(spark, "export_ingest", sf001)
    X.ingest_meter_exports(spark, sf001)
    reasons = {r.reason for r in X.quarantine(spark, out).select("reason").distinct().collect()}
    assert reasons <= {"blank", "comment", "field_count"} and "field_count" in reasons
    before = X.ingested_rows(spark, out).count()
    # A rerun finds every file ingested and neither loses nor repeats lines.
    X.ingest_meter_exports(spark, sf001)
    assert X.ingested_rows(spark, out).count() == before


def test_ingest_resumes_after_a_stop(spark, sf001, tmp_path, monkeypatch):
    lines = spark.read.parquet(os.path.join(sf001, "export_lines.parquet"))
    out = str(tmp_path / "ingest")
    full = str(tmp_path / "full")
    X.ingest_lines(spark, lines, full)
    first = lines.where(F.xxhash64("file_name") % 2 == 0)
    X.ingest_lines(spark, first, out)
    real = X.exports.classify_lines
    monkeypatch.setattr(X.exports, "classify_lines", lambda df: real(df).withColumn("line", F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        X.ingest_lines(spark, lines, out)
    monkeypatch.undo()
    assert {r.file_name for r in X.ingested_rows(spark, out).select("file_name").distinct().collect()} <= {
        r.file_name for r in first.select("file_name").distinct().collect()}
    # The next run takes exactly the files that no finished run has.
    X.ingest_lines(spark, lines, out)
    resumed = X.ingested_rows(spark, out)
    expected = X.ingested_rows(spark, full)
    assert resumed.count() == expected.count()
    assert resumed.exceptAll(expected).count() == 0


def test_meter_from_file_name(spark):
    df = spark.createDataFrame([("c00/m100000000356_202308_00000.txt",), ("m42_x.txt",), ("c1/x42_y.txt",)], "f string")
    got = [r[0] for r in df.select(parse.meter_from_file_name("f")).collect()]
    assert got == [100000000356, 42, None]


def test_no_readable_line_fails(spark, tmp_path):
    # Made-up export lines for the test: a header and comment lines only.
    rows = [("m1_2024.txt", 1, "Date;Time;Global_active_power"), ("m1_2024.txt", 2, "# nothing here")]
    folder = tmp_path / "exports"
    folder.mkdir()
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(
        str(folder / "export_lines.parquet"))
    with pytest.raises(ValueError):
        X.ingest_meter_exports(spark, str(folder))


def test_delimited_files_are_read_by_their_own_headers(spark, tmp_path):
    # Made-up export files with the usual faults.
    files = {
        "a/plain.txt": "Date;Time;Global_active_power;Remark\n1/2/2024;00:01:00;0.5;say \"hi\"; more\n# note\n\n  \n;;?; x \n",
        "a/swapped+1.txt": "\ufeffTime;Date;Extra;Voltage\r\n00:02:00;2/2/2024;dropped;240\r\nTime;Date;Extra;Voltage\r\n",
        "bare.txt": "3/2/2024;00:03:00;1;2;3;4;5;6;7;8\n" * 2,
        "again.txt": "Date;Time\nDate;Time\n4/2/2024;00:04:00\nDate;Time",
    }
    for name, text in files.items():
        (tmp_path / "exports" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "exports" / name).write_bytes(text.encode())
    reader = parse.scan_export_files(spark, str(tmp_path / "exports"))
    got = sorted((tuple(r) for r in reader.collect()), key=repr)
    none = (None,) * 9
    want = [("a/plain.txt", "1/2/2024", "00:01:00", "0.5", *none[:6], 'say "hi"'), ("a/plain.txt", "# note", *none),
            ("a/plain.txt", None, None, "?", *none[:6], " x "),
            ("a/swapped+1.txt", "2/2/2024", "00:02:00", None, None, "240", *none[:5]),
            ("a/swapped+1.txt", "Date", "Time", None, None, "Voltage", *none[:5]),
            *[("bare.txt", "3/2/2024", "00:03:00", *"1234567", None)] * 2,
            *[("again.txt", "Date", "Time", *none[:8])] * 2, ("again.txt", "4/2/2024", "00:04:00", *none[:8])]
    assert got == sorted(((r + none)[:11] for r in want), key=repr)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        parse.scan_export_files(spark, str(tmp_path / "missing"))


def test_large_delimited_files_are_split(spark, tmp_path):
    (tmp_path / "long.txt").write_text("Time;Date\n" + "".join(f"{i};d\n" for i in range(50_000)))
    (tmp_path / "short.txt").write_text("x;Time\nTime;x\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        rows = parse.scan_export_files(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() > 3
        times = [int(r["time_str"]) for r in rows.where("file_name = 'long.txt'").collect()]
        assert sorted(times) == list(range(50_000))
        assert sorted(r["date_str"] for r in rows.where("file_name = 'short.txt'").collect()) == ["Time", "x"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_a_second_ingest_without_new_files_adds_no_run(spark, sf0001, tmp_path):
    lines, out = read_table(spark, sf0001, "export_lines"), str(tmp_path / "ingest")
    some = lines.agg(F.min("file_name")).first()[0]
    for part in (lines.where(F.col("file_name") == some), lines, lines):
        X.ingest_lines(spark, part, out)
    assert len(X._finished_runs(spark, out)) == 2
    assert X.ingested_rows(spark, out).count() == parse.parsed_rows(parse.classify_lines(lines)).count()
