"""Bringing stored pattern records up to date after a new catalog release.

Most definitions stay the same from one release to the next.  Their records stay as
they are: numbers and keys of a record depend on its own definition alone.  Only
definitions that are new touch log lines again, and only runs whose records change
are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlescope.operators import patterns as po
from bundlescope.plans.jobs import stage_uploads
from bundlescope.session import scratch_dir
from bundlescope.sources import store as st

REPORT = "run_key string, pattern_name string, records_before bigint, records_after bigint"


def update_records(store: st.Store, requests: DataFrame, archives: DataFrame, catalog: DataFrame) -> DataFrame:
    """Make the stored records equal to those that ``catalog`` would give, and
    report what changed.

    run_key, pattern_name, records_before, records_after for every run and pattern
    name whose number of records is another one now.  The store must hold the
    records of the same archives from :func:`bundlescope.plans.jobs.pattern_extract`
    or an earlier update.  The applied definitions are stored last, so an update that
    stopped half-way can be repeated, and one that is repeated changes nothing.
    Records of loose files are left alone.
    """
    spark = store.spark
    folder = scratch_dir(spark, "definitions")
    po.definitions(catalog).write.parquet(folder)
    wanted, applied = spark.read.parquet(folder), store.read(st.DEFINITIONS_TABLE)
    added = wanted.join(applied, po.DEFINITION, "left_anti")
    changed = added.unionByName(applied.join(wanted, po.DEFINITION, "left_anti")) \
        .select(po.DEFINITION, "pattern_name").collect()  # no more rows than the two catalogs
    if not changed:
        return spark.createDataFrame([], REPORT)
    ids, names = ({r[i] for r in changed} for i in (0, 1))

    concerned = requests.join(F.broadcast(added.select("product").distinct()), "product", "left_semi")
    fresh_folder = scratch_dir(spark, "added-records")
    po.apply_definitions(stage_uploads(concerned, archives).files, added).write.parquet(fresh_folder)
    fresh = spark.read.parquet(fresh_folder)

    stored = store.read(st.PATTERN_TABLE, origin="archive")
    outdated = F.col(po.DEFINITION).isin(ids)
    before = _counts(stored, names, "records_before").checkpoint()
    runs = stored.where(outdated).select("run_key").union(fresh.select("run_key")).distinct().checkpoint()
    new_folder = scratch_dir(spark, "updated-records")
    store.read_runs(st.PATTERN_TABLE, runs).where(~outdated).unionByName(fresh).write.parquet(new_folder)
    store.replace_runs(st.PATTERN_TABLE, spark.read.parquet(new_folder), runs, large_runs=True)
    store.overwrite(st.DEFINITIONS_TABLE, wanted)

    after = _counts(store.read(st.PATTERN_TABLE, origin="archive"), names, "records_after")
    both = before.join(after, ["run_key", "pattern_name"], "full").na.fill(0)
    return both.where("records_before != records_after") \
        .select("run_key", "pattern_name", "records_before", "records_after")


def _counts(records: DataFrame, names: set[str], column: str) -> DataFrame:
    return records.where(F.col("pattern_name").isin(names)).groupBy("run_key", "pattern_name") \
        .agg(F.count("*").alias(column))
