"""Pattern and rule catalogs.

A catalog is a small table (about a hundred definitions, growing with the
product line, not with the data).  It is read as stored: no trimming, case
change or null replacement, repeated rows kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlescope.sources.csv import read_csv
from bundlescope.sources.store import PATTERN_CONFIG_TABLE, RULE_CONFIG_TABLE, Store
from bundlescope.sources.tables import PATTERN_CATALOG, RULE_CATALOG, read_table

PATTERN_COLUMNS = ["pattern_name", "product", "pattern_level", "folder", "file_name",
                   "enabled", "pattern_schema", "rel_version"]
RULE_COLUMNS = ["rule_name", "product", "pattern_name", "min_hits", "severity", "description"]
PATTERN_FIELDS = ["folder", "file_name", "pattern_schema", "pattern_name", "enabled",
                  "pattern_level"]

GLOBAL_LEVEL = "Global"

#: File formats that a site may keep its catalogs in.
CATALOG_FORMATS = ("csv", "json", "orc", "parquet")

_KINDS = {"pattern": PATTERN_CATALOG, "rule": RULE_CATALOG}


def read_pattern_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every pattern definition; the eight known columns first, extras after."""
    df = read_table(spark, folder, PATTERN_CATALOG)
    extra = [c for c in df.columns if c not in PATTERN_COLUMNS]
    return df.select(*[F.col(c).cast("string") for c in PATTERN_COLUMNS], *extra)


def read_rule_catalog(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, RULE_CATALOG)
    extra = [c for c in df.columns if c not in RULE_COLUMNS]
    return df.select(*RULE_COLUMNS, *extra)


def read_catalog(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """``'pattern'`` or ``'rule'``; any other kind fails before reading."""
    if not isinstance(kind, str) or kind not in _KINDS:
        raise ValueError(f"unknown catalog kind {kind!r}; expected 'pattern' or 'rule'")
    return read_pattern_catalog(spark, folder) if kind == "pattern" else read_rule_catalog(spark, folder)


def product_patterns(catalog: DataFrame, product: str, level: str = GLOBAL_LEVEL,
                     enabled_only: bool = False) -> DataFrame:
    """Rows of ``product`` at ``level``, both compared exactly."""
    out = catalog.where((F.col("product") == F.lit(product)) & (F.col("pattern_level") == F.lit(level)))
    if enabled_only:
        out = out.where(F.lower(F.trim(F.col("enabled"))) == F.lit("true"))
    return out


def pattern_fields(catalog: DataFrame) -> DataFrame:
    """The six fields the matcher reads; a catalog missing one is an error."""
    missing = [c for c in PATTERN_FIELDS if c not in catalog.columns]
    if missing:
        raise ValueError(f"pattern catalog lacks columns {missing}")
    return catalog.select(*PATTERN_FIELDS)


def _read_as(spark: SparkSession, path: str, fmt: str, columns: list[str]) -> DataFrame:
    """The known columns of a catalog file; min_hits is a number, the rest text."""
    types = {c: "bigint" if c == "min_hits" else "string" for c in columns}
    if fmt == "csv":
        df = read_csv(spark, path, multi_line=True)
    elif fmt == "json":  # null fields may be left out, so the columns are named here
        df = spark.read.schema(", ".join(f"{c} {t}" for c, t in types.items())) \
            .option("mode", "FAILFAST").json(path)
    else:
        df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(c).cast(t) for c, t in types.items()])


def import_catalogs(store: Store, pattern_path: str, rule_path: str, fmt: str) -> DataFrame:
    """Replace the stored catalogs by those in two files of one format; returns
    the pattern catalog as stored.  Both are read before either is replaced."""
    if fmt not in CATALOG_FORMATS:
        raise ValueError(f"unknown catalog format {fmt!r}; expected one of {CATALOG_FORMATS}")
    patterns = _read_as(store.spark, pattern_path, fmt, PATTERN_COLUMNS).checkpoint()
    rules = _read_as(store.spark, rule_path, fmt, RULE_COLUMNS).checkpoint()
    store.overwrite(PATTERN_CONFIG_TABLE, patterns)
    store.overwrite(RULE_CONFIG_TABLE, rules)
    return store.read(PATTERN_CONFIG_TABLE)
