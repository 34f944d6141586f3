"""Streams over made-up uploads: resubmitted ones, late archives, runs without any."""

from __future__ import annotations

import random
from datetime import datetime

from bundlescope.operators.runs import RUN_COLUMNS
from bundlescope.streaming import jobs as sj
from tests.conftest import archives_df, make_zip, requests_df

RUN = ("u", "01-02-2026@03-04-05.006", "p", "a###1.zip")


def test_archive_near_any_request_is_ingested_once(spark, tmp_path):
    from pyspark.sql import functions as F
    # Requests on days 1, 11 and 12; the archive lands on day 21.
    requests = requests_df(spark, [(1, *RUN), (2, *RUN), (3, *RUN)]).withColumn(
        "received_at", F.expr("timestamp_ntz'2026-03-01' + make_dt_interval("
                              "CASE request_id WHEN 1 THEN 0 WHEN 2 THEN 10 ELSE 11 END)"))
    archives = archives_df(spark, {"/in/a###1.zip": make_zip({"x.log": b"1\n2\n"})}) \
        .withColumn("modification_time", F.lit(datetime(2026, 3, 21)).cast("timestamp_ntz"))
    for name, df in (("requests", requests), ("archives", archives)):
        df.write.parquet(str(tmp_path / name))
    streams = [spark.readStream.schema(df.schema).parquet(str(tmp_path / name))
               for name, df in (("requests", requests), ("archives", archives))]
    raw, status, bad, state = (str(tmp_path / n) for n in ("raw", "status", "bad", "state"))
    sj.ingest(*streams, lambda: spark.read.parquet(str(tmp_path / "archives")), raw, status, bad, state).awaitTermination()
    assert sorted(r.log_text for r in sj.read_sink(spark, raw).collect()) == ["1", "2"]


def test_archives_of_one_row_group_are_unpacked_by_many_tasks(spark, tmp_path):
    from pyspark.sql import functions as F
    rng = random.Random(1)
    landed = archives_df(spark, {f"/in/{i}.zip": make_zip({"x.log": rng.randbytes(1 << 20)}) for i in range(12)})
    landed.coalesce(1).write.parquet(str(tmp_path / "archives"))
    batch = landed.select(F.lit("r").alias("run_key"), *[F.lit("x").alias(c) for c in RUN_COLUMNS[1:]],
                          F.col("path").alias("archive_path"), F.col("modification_time").cast("string").alias("landed"))
    entries = sj._entries_of(batch, lambda: spark.read.parquet(str(tmp_path / "archives")))
    tasks = entries.where("kind = 'file'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 2 and sum(t[1] for t in tasks) == 12


def test_alerts_count_all_archives_and_runs_without_any(spark, tmp_path):
    from pyspark.sql import functions as F
    # Two archives of one name land five days apart, each in a batch of its own.
    requests = requests_df(spark, [(1, *RUN), (2, "v", *RUN[1:3], "b###2.zip")])
    archives = archives_df(spark, {"/in/1/a###1.zip": make_zip({"x.log": b"bad 1\nbad 2\n"}),
                                   "/in/2/a###1.zip": make_zip({"y.log": b"bad 3\n"})}) \
        .withColumn("modification_time", F.when(F.col("path").contains("/2/"),
                    F.lit("2026-03-06")).otherwise("2026-03-01").cast("timestamp_ntz"))
    catalog = spark.createDataFrame(
        [("bad", "p", "Global", "", ".log", "true", '{"regex": "bad (.)", "keys": ["n"]}', "1")],
        "pattern_name string, product string, pattern_level string, folder string, "
        "file_name string, enabled string, pattern_schema string, rel_version string")
    rules = spark.createDataFrame(
        [("always", "p", "none", 0, "low"), ("some", "p", "bad", 1, "high"),
         ("many", "p", "bad", 3, "critical"), ("more", "p", "bad", 4, "critical")],
        "rule_name string, product string, pattern_name string, min_hits bigint, severity string")
    requests.write.parquet(str(tmp_path / "requests"))
    for day in ("1", "2"):
        archives.where(F.col("path").contains(f"/{day}/")).coalesce(1) \
            .write.mode("append").parquet(str(tmp_path / "archives"))
    streams = [spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
               .parquet(str(tmp_path / name))
               for name, df in (("requests", requests), ("archives", archives))]
    sink = str(tmp_path / "sink")
    sj.alerts(*streams, lambda: spark.read.parquet(str(tmp_path / "archives")), catalog, rules,
              sink, str(tmp_path / "state")).awaitTermination()
    run, other = "u###01-02-2026@03-04-05.006###p###a", "v###01-02-2026@03-04-05.006###p###b"
    assert sorted(map(tuple, sj.read_alerts(spark, sink).collect())) == [
        (run, "always", "low", 0), (run, "many", "critical", 3), (run, "some", "high", 3),
        (other, "always", "low", 0)]
