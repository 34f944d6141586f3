"""Pattern definitions: validation and record extraction.

A definition's ``pattern_schema`` is JSON ``{"regex": ..., "keys": [...],
"time_regex": ...}`` (``time_regex`` optional).  Every line where ``regex``
finds a match, in a file the definition applies to, gives one record:
``keyN`` is the Nth key and ``valN`` capture group N of the first match.

The definitions are broadcast.  A file's lines are split once and filtered for
each definition with higher-order functions; the surviving lines are exploded with
their position, which numbers the records of each file and definition without a
window or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bundlescope.functions.columns import path_contains
from bundlescope.functions.regex import group_count, needed_text
from bundlescope.functions.text import decoded_text, is_decodable, split_lines
from bundlescope.operators.joins import small_side
from bundlescope.sources.catalogs import PATTERN_COLUMNS

MAX_KEYS = 10
KEY_COLUMNS = [f"key{i}" for i in range(1, MAX_KEYS + 1)]
VAL_COLUMNS = [f"val{i}" for i in range(1, MAX_KEYS + 1)]

#: The pattern result shape: 32 text columns, ``val5`` once.
RESULT_COLUMNS = ["rel_version", "folder", "file_name", "pattern_name", "product", "username",
                  "log_bundle", "index_timestamp", "pattern_seq_id", "unique_pattern_key",
                  "schema_file_name", "date_time", *KEY_COLUMNS, *VAL_COLUMNS]
RESULT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RESULT_COLUMNS])

_COMPILES = "try_reflect('java.util.regex.Pattern', 'compile', {})"


#: Columns of extracted records: the result shape and where each was found.
RECORD_COLUMNS = [*RESULT_SCHEMA.names, "run_key", "path", "row_index"]

#: Which definition a record comes from.
DEFINITION = "definition_id"


def conform(df: DataFrame, schema: T.StructType = RESULT_SCHEMA) -> DataFrame:
    """Fit ``df`` to ``schema``: present columns cast, missing ones null,
    others dropped, in the schema's order."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def parsed_definitions(catalog: DataFrame) -> DataFrame:
    """Distinct catalog rows with their parsed schema and the first problem.

    Problems, first that applies: ``null_needle``, ``no_schema``,
    ``bad_json``, ``too_many_keys``, ``bad_regex`` (does not compile as a
    Java regex), ``key_group_mismatch``, ``name_conflict`` (another distinct
    row has the same name), ``level_case``.
    """
    defs = catalog.select(*PATTERN_COLUMNS).distinct()
    v = F.expr("try_parse_json(pattern_schema)")
    regex_v = F.expr("variant_get(try_parse_json(pattern_schema), '$.regex')")
    keys_v = F.expr("variant_get(try_parse_json(pattern_schema), '$.keys')")
    time_v = F.expr("variant_get(try_parse_json(pattern_schema), '$.time_regex')")
    parsed = defs.select(
        "*",
        v.isNotNull().alias("_json"),
        F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False)).alias("_object"),
        F.coalesce(F.schema_of_variant(regex_v) == "STRING", F.lit(False)).alias("_regex_ok"),
        F.coalesce(F.schema_of_variant(keys_v).isin("ARRAY<STRING>", "ARRAY<VOID>"),
                   F.lit(False)).alias("_keys_ok"),
        F.expr("try_variant_get(try_parse_json(pattern_schema), '$.regex', 'string')").alias("regex"),
        F.expr("try_variant_get(try_parse_json(pattern_schema), '$.keys', 'array<string>')")
        .alias("keys"),
        F.when(F.coalesce(F.schema_of_variant(time_v) == "STRING", F.lit(False)),
               F.expr("try_variant_get(try_parse_json(pattern_schema), '$.time_regex', 'string')"))
        .alias("time_regex"),
    )
    parsed = parsed.withColumn("regex_groups", group_count("regex")) \
        .withColumn("time_groups", group_count("time_regex")) \
        .withColumn("_names", F.count("*").over(Window.partitionBy("pattern_name")))
    compiles = F.expr(_COMPILES.format("regex")).isNotNull()
    time_compiles = F.col("time_regex").isNull() | F.expr(_COMPILES.format("time_regex")).isNotNull()
    problem = (
        F.when(F.col("folder").isNull() | F.col("file_name").isNull(), F.lit("null_needle"))
        .when(F.col("pattern_schema").isNull(), F.lit("no_schema"))
        .when(~(F.col("_json") & F.col("_object") & F.col("_regex_ok") & F.col("_keys_ok")),
              F.lit("bad_json"))
        .when(F.exists("keys", lambda k: k.isNull()), F.lit("bad_json"))
        .when(F.size("keys") > MAX_KEYS, F.lit("too_many_keys"))
        .when(~(compiles & time_compiles), F.lit("bad_regex"))
        .when(F.size("keys") != F.col("regex_groups"), F.lit("key_group_mismatch"))
        .when(F.col("_names") > 1, F.lit("name_conflict"))
        .when((F.lower("pattern_level") == "global") & (F.col("pattern_level") != "Global"),
              F.lit("level_case")))
    return parsed.withColumn("problem", problem) \
        .drop("_json", "_object", "_regex_ok", "_keys_ok", "_names")


def catalog_problems(catalog: DataFrame) -> DataFrame:
    """The eight catalog columns of each distinct row plus ``problem``."""
    return parsed_definitions(catalog).select(*PATTERN_COLUMNS, "problem")


def usable_definitions(catalog: DataFrame) -> DataFrame:
    """Enabled definitions whose only possible problem is a name conflict."""
    enabled = F.lower(F.trim(F.col("enabled"))) == F.lit("true")
    ok = F.col("problem").isNull() | (F.col("problem") == F.lit("name_conflict"))
    return parsed_definitions(catalog).where(enabled & ok)


def definitions(catalog: DataFrame) -> DataFrame:
    """The usable global definitions, each with a ``definition_id`` that stays the
    same as long as the definition does."""
    identity = F.md5(F.to_json(F.struct(*PATTERN_COLUMNS)).cast("binary"))
    return usable_definitions(catalog).where(F.col("pattern_level") == "Global") \
        .withColumn(DEFINITION, identity)


def extract_records(files: DataFrame, catalog: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records from member ``files`` (with content and run tags).

    Output: the 32 result columns with ``pattern_seq_id`` as bigint, then
    ``run_key``, ``path``, ``row_index``, ``definition_id`` and the columns of
    ``files`` to ``keep``.
    """
    return apply_definitions(files, definitions(catalog), keep)


def apply_definitions(files: DataFrame, defs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """:func:`extract_records` for chosen rows of :func:`definitions`.

    A file's lines are split once for all definitions that apply to it.  One
    definition after the other goes over them, so that its regex is compiled
    once, and only lines that hold its required text are searched.
    """
    by_product = small_side(defs.withColumn("needed", needed_text("regex")).groupBy(
        F.col("product").alias("pattern_product")).agg(F.collect_list(F.struct(
            "pattern_name", "rel_version", F.col("folder").alias("needle"),
            F.col("file_name").alias("schema_file_name"), "regex", "keys", "time_regex", "time_groups",
            "needed", DEFINITION)).alias("_defs")))
    applying = F.filter("_defs", lambda d: path_contains(F.col("path"), d["needle"])
                        & path_contains(F.col("path"), d["schema_file_name"]))
    matched = files.select("run_key", "path", "product", "content", "username", "upload_time", "log_bundle",
                           F.col("folder_name").alias("folder"), "file_name", *(keep or [])) \
        .join(by_product, F.col("product") == F.col("pattern_product")) \
        .withColumn("_defs", applying).where(F.size("_defs") > 0)
    lines = F.when(is_decodable("content"), split_lines(decoded_text("content")))
    numbered = F.transform(lines, lambda text, i: F.struct((i + 1).cast("bigint").alias("row_index"),
                                                           text.alias("log_text")))

    def hits(lines: Column, d: Column) -> Column:
        return F.filter(lines, lambda line: F.contains(line["log_text"], d["needed"])
                        & (F.regexp_instr(line["log_text"], d["regex"]) > 0))

    # The lines are the one element of an array, so that they are computed once.
    found = F.transform(F.array(numbered), lambda lines: F.transform(
        "_defs", lambda d: F.struct(d.alias("d"), hits(lines, d).alias("hits"))))
    exploded = matched.select("*", F.inline(F.get(found, F.lit(0)))).drop("_defs", "content") \
        .select("*", F.posexplode("hits").alias("_pos", "_hit")).select("*", "d.*", "_hit.*")
    values = [F.when(F.size("keys") >= i,
                     F.nullif(F.expr(f"regexp_extract(log_text, regex, {i})"), F.lit("")))
              for i in range(1, MAX_KEYS + 1)]
    key_cols = [F.try_element_at(F.col("keys"), F.lit(i)) for i in range(1, MAX_KEYS + 1)]
    date_time = F.when(
        (F.col("time_groups") >= 1) & F.expr("regexp_instr(log_text, time_regex) > 0"),
        F.nullif(F.expr("regexp_extract(log_text, time_regex, 1)"), F.lit("")))
    unique_key = F.md5(F.concat_ws("###", "path", "pattern_name", F.col("row_index").cast("string")))
    return exploded.select(
        "rel_version", "folder", "file_name", "pattern_name", "product", "username", "log_bundle",
        F.col("upload_time").alias("index_timestamp"),
        (F.col("_pos") + 1).cast("bigint").alias("pattern_seq_id"),
        unique_key.alias("unique_pattern_key"), "schema_file_name", date_time.alias("date_time"),
        *[k.alias(f"key{i}") for i, k in enumerate(key_cols, 1)],
        *[v.alias(f"val{i}") for i, v in enumerate(values, 1)],
        "run_key", "path", "row_index", DEFINITION, *(keep or []))
