"""Keeping rule results up to date while archives keep arriving.

Rules only need the number of records of each pattern, so these counts are stored
for every archive.  When more archives arrive, only those are unpacked; their counts
join the stored ones, and the rules are evaluated again for their runs alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlescope.operators import coverage
from bundlescope.operators import files as fo
from bundlescope.operators import lines as lo
from bundlescope.operators import patterns as po
from bundlescope.operators import rules as rlo
from bundlescope.operators import runs as ro
from bundlescope.operators.joins import small_side
from bundlescope.plans.jobs import stage
from bundlescope.session import scratch_dir
from bundlescope.sources import catalogs
from bundlescope.sources import store as st

HITS_TABLE = "archive_pattern_hits"
EVALUATED_TABLE = "evaluated_archives"


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    folder = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def refresh_findings(store: st.Store, requests: DataFrame, archives: DataFrame, patterns: DataFrame,
                     rules: DataFrame) -> DataFrame:
    """Evaluate the rules of all runs that are new or have new archives.

    run_key, rule_name, severity, hits_before, hits for every rule that fires now
    and did not before the new archives.  The stored rule results of these runs are
    replaced; those of other runs stay.  Archives are listed as evaluated at the end,
    so a refresh that stopped half-way can be repeated.  Both catalogs must be the
    same each time; after a change, start with an empty store.
    """
    runs = ro.runs(requests)
    pairs = ro.run_archives(runs, archives).select("run_key", "archive_path", "modification_time") \
        .unionByName(runs.select("run_key", F.lit("").alias("archive_path")), allowMissingColumns=True)
    if store.exists(EVALUATED_TABLE):
        pairs = pairs.join(store.read(EVALUATED_TABLE), ["run_key", "archive_path"], "left_anti")
    fresh = _stored(pairs, "new-archives")
    changed = _stored(runs.join(fresh.select("run_key").distinct(), "run_key", "left_semi"), "changed-runs")

    # The landing time lets the scan skip row groups without new archives.
    since = fresh.agg(F.min("modification_time")).first()[0]
    landed = archives.where(F.col("modification_time") >= F.lit(since)) if since else archives.limit(0)
    new = landed.join(small_side(fresh.select(F.col("archive_path").alias("path")).distinct()), "path", "left_semi")
    entries = fo.run_entries(requests, new).join(
        small_side(fresh.select("run_key", "archive_path")), ["run_key", "archive_path"], "left_semi")
    found = po.extract_records(_stored(fo.member_files(entries), "new-files"), patterns, keep=["archive_path"])
    hits = found.groupBy("run_key", "archive_path", "pattern_name").agg(F.count("*").alias("hits"))
    if store.exists(HITS_TABLE):
        before = _stored(store.read_runs(HITS_TABLE, changed).join(
            fresh, ["run_key", "archive_path"], "left_anti"), "earlier-hits")
    else:
        before = hits.limit(0)
    store.put_runs(HITS_TABLE, before.unionByName(hits), changed)

    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy("run_key", "pattern_name").agg(F.sum("hits").alias("hits"))

    results = _stored(rlo.judge(changed, total(store.read_runs(HITS_TABLE, changed)), rules).join(
        total(before).withColumnRenamed("hits", "hits_before"), ["run_key", "pattern_name"], "left")
        .na.fill(0, ["hits_before"]), "new-results")
    store.replace_runs(st.RULE_TABLE, results.select(*rlo.RESULT_COLUMNS), changed)
    store.append(EVALUATED_TABLE, fresh.select("run_key", "archive_path"))
    return results.where(F.col("fired") & (F.col("hits_before") < F.col("min_hits"))) \
        .select("run_key", "rule_name", "severity", "hits_before", "hits")


def unexplained_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error messages that no pattern of the catalog records."""
    files = stage(spark, tables_dir).files
    return coverage.unexplained_errors(
        lo.raw_log_lines(files), po.extract_records(files, catalogs.read_pattern_catalog(spark, tables_dir)))
