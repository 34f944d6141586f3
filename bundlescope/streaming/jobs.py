"""Continuous ingest, matching, alerting and request-stream jobs.

Event times: ``received_at`` for requests, ``modification_time`` for
archives.  Either may arrive first, up to ``LATENESS`` apart, so both sides
carry that watermark and the stream-stream join keeps each side's state for
that long and no longer.

Only paths, names and times of archives go through the join.  The bytes are read
after it, by ``read_archives``: a function that returns the archives landed so
far (``path``, ``modification_time``, ``content``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bundlescope.functions.columns import archive_name, bundle_name, run_key
from bundlescope.operators import files as fo
from bundlescope.operators import lines as lo
from bundlescope.operators import matching as mo
from bundlescope.operators import patterns as po
from bundlescope.operators import rules as rlo
from bundlescope.operators.joins import small_side
from bundlescope.operators.runs import has_identity
from bundlescope.sources.archives import KIND_ARCHIVE
from bundlescope.sources.store import Store

LATENESS = "14 days"
BATCH = "batch_id"
EVENT = "_event_time"

ALERTS_TABLE = "alerts"
HITS_TABLE = "hits"
_HITS_SCHEMA = "run_key string, pattern_name string, hits bigint"


def with_event_time(df: DataFrame, column: str) -> DataFrame:
    """Watermarks need TIMESTAMP; the tables carry TIMESTAMP_NTZ wall-clock
    times, so a TIMESTAMP copy serves as the event time."""
    return df.withColumn(EVENT, F.col(column).cast("timestamp")) \
        .withWatermark(EVENT, LATENESS)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by a streaming job (without the batch column)."""
    return spark.read.parquet(path).drop(BATCH)


def unique_requests(requests: DataFrame) -> DataFrame:
    """Drop double-posted requests (same request_id) within the lateness bound."""
    return with_event_time(requests, "received_at") \
        .dropDuplicatesWithinWatermark(["request_id"]).drop(EVENT)


def request_dedup(requests: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append each request once, however often it is posted or replayed."""
    deduped = unique_requests(requests)
    return (deduped.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def upload_rate(requests: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Hourly distinct requests per product, tolerating ``LATENESS``.

    Double posts are identical rows, so they share the hour and product of
    their request; keeping one row per (hour, product, request_id) in the
    aggregation state is therefore a global de-duplication, bounded by the
    watermark.  Each batch writes the keys it updated; :func:`rates` counts
    them.
    """
    keyed = with_event_time(requests, "received_at").groupBy(
        F.window(EVENT, "1 hour").alias("w"), "product", "request_id").count()

    def sink_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                                  "product", "request_id"), sink, batch_id)

    return (keyed.writeStream.foreachBatch(sink_batch).outputMode("update")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def rates(spark: SparkSession, sink: str) -> DataFrame:
    keys = read_sink(spark, sink).select("window_start", "product", "request_id").distinct()
    return keys.groupBy("window_start", "product").agg(F.count("*").alias("requests"))


def run_stream(requests: DataFrame) -> DataFrame:
    """The run of every request with a full identity."""
    return with_event_time(requests.where(has_identity()), "received_at") \
        .select(run_key("username", "upload_time", "product", bundle_name("bundle_file"))
                .alias("run_key"), "username", "upload_time", "product",
                bundle_name("bundle_file").alias("log_bundle"), "bundle_file",
                F.col(EVENT).alias("received_at"))


def run_archive_stream(requests: DataFrame, archives: DataFrame) -> DataFrame:
    """Each run with each archive that landed within ``LATENESS`` of any of the
    run's requests, once."""
    reqs = run_stream(requests)
    arcs = with_event_time(archives, "modification_time").select(
        F.col("path").alias("archive_path"), archive_name("path").alias("archive_name"),
        F.col(EVENT).alias("landed_at"), F.col("modification_time").cast("string").alias("landed"))
    window = F.expr(f"INTERVAL {LATENESS}")
    cond = ((reqs["bundle_file"] == arcs["archive_name"])
            & (arcs["landed_at"] >= reqs["received_at"] - window)
            & (arcs["landed_at"] <= reqs["received_at"] + window))
    # Resubmitted runs meet an archive once for each request.  Only the landing
    # time stays an event time, as the memory of pairs seen goes by it.
    return reqs.join(arcs, cond, "inner").drop("received_at", "archive_name") \
        .dropDuplicatesWithinWatermark(["run_key", "archive_path"])


def _entries_of(batch: DataFrame, read_archives: Callable[[], DataFrame],
                keep_content: bool = True) -> DataFrame:
    """Unpacked entries of the archives in a batch.  The batch's span of landing
    times goes to the scan, which skips the files and row groups outside it.  Archives
    that landed together often lie in one row group, which a single task reads, so they
    are spread over tasks before they are unpacked."""
    wanted = small_side(fo.runs_by(batch, "archive_path"))
    span = batch.agg(F.min("landed").alias("first"), F.max("landed").alias("last")).first()
    archives = read_archives()
    when = archives.schema["modification_time"].dataType
    landed = archives.where(F.col("modification_time").between(
        F.lit(span["first"]).cast(when), F.lit(span["last"]).cast(when)))
    return fo.unpack_runs(landed.join(wanted, F.col("path") == F.col("archive_path")).repartition("path"),
                          keep_content)


def ingest(requests: DataFrame, archives: DataFrame, read_archives: Callable[[], DataFrame],
           raw_sink: str, status_sink: str, quarantine_sink: str, checkpoint: str) -> StreamingQuery:
    """Unpack archives as they land and append lines, status and quarantine rows."""
    def sink_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        entries = _entries_of(batch, read_archives).persist()
        files = fo.member_files(entries)
        _write_batch(lo.raw_log_lines(files), raw_sink, batch_id)
        _write_batch(fo.file_status(files), status_sink, batch_id)
        failed = entries.where((F.col("kind") == KIND_ARCHIVE) & ~F.col("readable")) \
            .select("run_key", "archive_path", "error")
        _write_batch(failed, quarantine_sink, batch_id)
        entries.unpersist()
        batch.unpersist()

    return (run_archive_stream(requests, archives).writeStream.foreachBatch(sink_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def match(requests: DataFrame, archives: DataFrame, read_archives: Callable[[], DataFrame],
          catalog: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Match the files of newly landed archives against the global catalog."""
    def sink_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        files = fo.member_files(_entries_of(batch, read_archives, keep_content=False))
        _write_batch(mo.match_files(files, catalog).select(*mo.MATCH_COLUMNS), sink, batch_id)
        batch.unpersist()

    return (run_archive_stream(requests, archives).writeStream.foreachBatch(sink_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def alerts(requests: DataFrame, archives: DataFrame, read_archives: Callable[[], DataFrame],
           catalog: DataFrame, rules: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Keep one alert (run_key, rule_name, severity, hits) per run and rule that fires.

    A run is judged when its request arrives, as some rules fire without any
    hit, and again with each of its archives.  The hits found so far are kept in
    a table below ``sink``, so an alert always has the run's full count; a later
    archive of the run replaces its alerts and never adds a second one.
    """
    landed = run_archive_stream(requests, archives).drop("landed_at")
    asked = run_stream(requests).drop("received_at")

    def sink_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        store = Store(batch.sparkSession, sink)
        files = fo.member_files(_entries_of(batch.where(F.col("archive_path").isNotNull()),
                                            read_archives))
        _write_batch(rlo.pattern_hits(po.extract_records(files, catalog)),
                     store.path(HITS_TABLE), batch_id)
        judged = batch.select("run_key", "product").distinct()
        hits = store.read(HITS_TABLE, _HITS_SCHEMA).join(judged, "run_key", "left_semi") \
            .groupBy("run_key", "pattern_name").agg(F.sum("hits").alias("hits"))
        fired = rlo.judge(judged, hits, rules).where(F.col("fired"))
        store.put_runs(ALERTS_TABLE, fired.select("run_key", "rule_name", "severity", "hits"))
        batch.unpersist()

    return (landed.unionByName(asked, allowMissingColumns=True)
            .writeStream.foreachBatch(sink_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts raised so far, one row per run and rule."""
    return Store(spark, sink).read(ALERTS_TABLE) \
        .select("run_key", "rule_name", "severity", "hits")
