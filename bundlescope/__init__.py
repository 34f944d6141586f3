"""bundlescope: analyse diagnostic log bundles at scale with Spark.

An upload request names a zip archive of log files.  This package unpacks the
archives on executors, turns their files into numbered log lines tagged with
the run they belong to, reports the ingest status of every file and archive,
matches files against a per-product pattern catalog, extracts key/value
records, evaluates rules over them and stores the results as tables
partitioned by run.  Every function takes and returns DataFrames; the caller
owns the SparkSession.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
