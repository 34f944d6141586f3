"""A store of named result tables under one root folder.

Tables are Parquet by default (any Spark file format and options pass
through).  Result tables are partitioned by ``run_key`` and by the origin of the
rows (archives or loose files), and written with dynamic partition overwrite.
So publishing a run replaces exactly what the same kind of job stored for it,
and rerunning a job after a stop leaves no duplicates.

A run whose new result is empty must be cleared too, but dynamic overwrite
only replaces partitions that receive rows.  Every run of a write therefore
gets one marker row (``_cleared`` true, every other value null);
:meth:`Store.read` drops markers, so readers see an empty run.  Nothing outside Spark's own
overwrite ever removes files.

A folder and a file for each run take far longer to make than the rows of a run take
to write.  Tables that need no folders can therefore be kept by
:meth:`Store.put_runs` in files shared by all runs.  They are only ever added to; of
a run's rows the ones written last count, and :meth:`Store.read` leaves out the others.
A table keeps the form it was first written in, whichever method writes to it later.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bundlescope.operators.joins import small_side
from bundlescope.session import checkpoint_root

RUN_KEY = "run_key"
CLEARED = "_cleared"
ORIGIN = "_origin"
WRITTEN = "_written"

RAW_TABLE = "log_file_raw_database"
STATUS_TABLE = "log_file_status_database"
PATTERN_TABLE = "log_file_pattern_database"
RULE_TABLE = "log_file_rule_database"
BUNDLE_STATUS_TABLE = "log_bundle_status_database"
MATCH_TABLE = "log_file_match_database"
RULE_SUMMARY_TABLE = "log_rule_summary_database"
PATTERN_CONFIG_TABLE = "config_patterns"
RULE_CONFIG_TABLE = "config_rules"
DEFINITIONS_TABLE = "applied_pattern_definitions"

#: Runs that are looked up by their folders at most.
PRUNED_RUNS = 1000

STORE_ROOT_CONF = "bundlescope.store.root"


def _with_markers(df: DataFrame, runs: DataFrame | None) -> DataFrame:
    rows = df.withColumn(CLEARED, F.lit(False))
    if runs is None:
        return rows
    return rows.unionByName(runs.select(RUN_KEY).distinct().withColumn(CLEARED, F.lit(True)),
                            allowMissingColumns=True)


def side_by_side(spark: SparkSession, writes: list[Callable[[], object]]) -> None:
    """Write different tables at the same time.  A write puts its runs' folders in
    place one by one at its end; meanwhile, the others' tasks can go on."""
    with ThreadPool(len(writes)) as pool:
        for write in [pool.apply_async(inheritable_thread_target(spark)(w)) for w in writes]:
            write.get()


class Store:
    """Named tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.format(self.fmt).options(**self.options).load(self.path(table)).schema
            return True
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return False
            raise

    def read(self, table: str, schema: T.StructType | None = None,
             origin: str | None = None) -> DataFrame:
        """Read a table back, or only what one ``origin`` has stored; ``run_key``
        is always text, markers are dropped."""
        reader = self.spark.read.format(self.fmt).options(**self.options)
        df = (reader.schema(schema) if schema else reader).load(self.path(table))
        if schema is None and dict(df.dtypes).get(RUN_KEY, "string") != "string":
            fields = [T.StructField(f.name, T.StringType(), True) if f.name == RUN_KEY else f
                      for f in df.schema.fields]
            df = reader.schema(T.StructType(fields)).load(self.path(table))
        if WRITTEN in df.columns:
            # Only runs written more than once are joined: few, while the rows can be many.
            again = small_side(df.groupBy(F.col(RUN_KEY).alias("_run"), F.col(ORIGIN).alias("_from"))
                               .agg(F.min(WRITTEN).alias("_first"), F.max(WRITTEN).alias("_last"))
                               .where("_first < _last"))
            df = df.join(again, (F.col(RUN_KEY) == F.col("_run")) & (F.col(ORIGIN) == F.col("_from"))
                         & (F.col(WRITTEN) < F.col("_last")), "left_anti").drop(WRITTEN)
        if CLEARED in df.columns:
            df = df.where(~F.col(CLEARED)).drop(CLEARED)
        if origin is not None:
            df = df.where(F.col(ORIGIN) == origin)
        return df.drop(ORIGIN)

    def read_runs(self, table: str, runs: DataFrame, origin: str | None = "archive") -> DataFrame:
        """What ``origin`` has stored for the given runs; None reads all origins.
        Of up to PRUNED_RUNS runs, only their own folders are read."""
        keys = runs.select(RUN_KEY).distinct()
        stored = self.read(table, origin=origin)
        few = keys.take(PRUNED_RUNS + 1)
        if len(few) <= PRUNED_RUNS:
            return stored.where(F.col(RUN_KEY).isin([r[0] for r in few]))
        return stored.join(keys, RUN_KEY, "left_semi")

    def _writer(self, df: DataFrame, mode: str):
        return df.write.format(self.fmt).options(**self.options).mode(mode)

    def overwrite(self, table: str, df: DataFrame) -> str:
        """Replace the whole table with ``df``; returns ``'Done'``."""
        self._writer(df, "overwrite").save(self.path(table))
        return "Done"

    def load_csv(self, table: str, csv_path: str, multi_line: bool = False) -> str:
        """Replace the whole table with the rows of a CSV file (all text);
        the table written is always the one named.  Returns ``'Done'``.
        ``multi_line`` allows line breaks in quoted values, as in ``read_csv``."""
        from bundlescope.sources.csv import read_csv
        return self.overwrite(table, read_csv(self.spark, csv_path, multi_line))

    def append(self, table: str, df: DataFrame) -> str:
        self._writer(df, "append").save(self.path(table))
        return "Done"

    def replace_runs(self, table: str, df: DataFrame, runs: DataFrame | None = None,
                     origin: str = "archive", large_runs: bool = False) -> str:
        """Replace what ``origin`` has stored for every run in ``df`` and in
        ``runs``; other runs, and rows of the same runs from another origin,
        stay untouched.  One write does it all.

        The rows of a run and its marker meet in one task, so a run is one file.
        With ``large_runs`` (tables of lines or records) Spark splits runs that
        are too large for a task over several.

        A new table has nothing to replace and is appended to: an overwrite makes
        and clears the folder of every run one by one at its end.  So the first write
        of a table must not run beside another write of the same table."""
        stored = self.exists(table)
        if stored and self._shares_files(table):
            return self.put_runs(table, df, runs, origin, large_runs)
        rows = _with_markers(df, runs)
        if large_runs:
            rows = rows.hint("rebalance", RUN_KEY)
        else:
            rows = rows.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), RUN_KEY)
        (self._writer(rows.withColumn(ORIGIN, F.lit(origin)), "overwrite" if stored else "append")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(RUN_KEY, ORIGIN)
         .save(self.path(table)))
        return "Done"

    def _shares_files(self, table: str) -> bool:
        return WRITTEN in self.spark.read.format(self.fmt).options(**self.options).load(self.path(table)).columns

    def put_runs(self, table: str, df: DataFrame, runs: DataFrame | None = None,
                 origin: str = "archive", large_runs: bool = False) -> str:
        """:meth:`replace_runs` for a table kept in files shared by all runs.  With
        ``large_runs`` the rows stay in the tasks that made them; few short rows are
        gathered in a few files."""
        if self.exists(table) and not self._shares_files(table):
            return self.replace_runs(table, df, runs, origin, large_runs)
        rows = _with_markers(df, runs).withColumn(ORIGIN, F.lit(origin)).withColumn(WRITTEN, F.lit(time.time_ns()))
        return self.append(table, rows if large_runs else rows.hint("rebalance"))

    def merge(self, table: str, df: DataFrame, key: list[str], scratch: str) -> str:
        """Upsert ``df`` into ``table`` on ``key``: matching rows are updated,
        others inserted; never two rows for one key.

        The merged table is built in ``scratch`` (a fresh folder) and then
        written over the table, because a table cannot be overwritten while
        it is being read.
        """
        incoming = df.dropDuplicates(key)
        if self.exists(table):
            current = self.read(table, df.schema)
            kept = current.join(incoming.select(*key), key, "left_anti")
            merged = kept.unionByName(incoming)
        else:
            merged = incoming
        merged.write.mode("overwrite").parquet(scratch)
        return self.overwrite(table, self.spark.read.schema(df.schema).parquet(scratch))


def default_store(spark: SparkSession) -> Store:
    """The store named by ``bundlescope.store.root``, else one below the
    shared checkpoint folder."""
    root = spark.conf.get(STORE_ROOT_CONF, None)
    if not root:
        root = f"{checkpoint_root(spark)}/bundlescope-store"
    return Store(spark, root)
