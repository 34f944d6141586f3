"""Reports over runs, files, lines, records and rule results.

All of them aggregate with built-in functions: Spark combines partial
aggregates map-side, so a run or product holding a large share of the rows
still sends one small row per task across the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bundlescope.functions.columns import (
    bundle_name, event_time, extension, run_key, tokens, upload_ts,
)
from bundlescope.functions.text import decoded_text, is_decodable, split_lines
from bundlescope.operators.runs import has_identity

DONE = "Done"


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def run_line_totals(decoded_files: DataFrame) -> DataFrame:
    """Per run: files, bytes, lines, undecodable files."""
    return decoded_files.groupBy("run_key").agg(
        F.count("*").alias("files"), F.sum("size").cast("bigint").alias("bytes"),
        F.sum("total_rows").cast("bigint").alias("lines"),
        _count_if(~F.col("valid")).alias("error_files"))


def product_ingest_daily(run_table: DataFrame, decoded_files: DataFrame) -> DataFrame:
    """Per product and upload day: runs, files and lines (valid upload times only)."""
    per_run = decoded_files.groupBy("run_key").agg(
        F.count("*").alias("files"), F.sum("total_rows").alias("lines"))
    dated = run_table.withColumn("day", F.to_date(upload_ts("upload_time"))) \
        .where(F.col("day").isNotNull()).select("run_key", "product", "day")
    joined = dated.join(per_run, "run_key", "left")
    return joined.groupBy("product", "day").agg(
        F.count("*").alias("runs"),
        F.coalesce(F.sum("files"), F.lit(0)).cast("bigint").alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"))


def user_upload_activity(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Per uploader: requests, runs, runs not Done, first and last request."""
    users = requests.where(F.col("username").isNotNull())
    key = F.when(has_identity(), run_key("username", "upload_time", "product",
                                         bundle_name("bundle_file")))
    keyed = users.withColumn("_run", key)
    per_user = keyed.groupBy("username").agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct("_run").alias("runs"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    bad = status.where(F.col("status") != F.lit(DONE)).select(F.col("run_key").alias("_run"))
    not_done = keyed.select("username", "_run").distinct().join(bad, "_run") \
        .groupBy("username").agg(F.count("*").alias("runs_not_done"))
    return per_user.join(not_done, "username", "left").select(
        "username", "requests", "runs",
        F.coalesce("runs_not_done", F.lit(0)).cast("bigint").alias("runs_not_done"),
        "first_received", "last_received")


def member_type_profile(decoded_files: DataFrame) -> DataFrame:
    with_ext = decoded_files.withColumn("extension", extension("file_name"))
    return with_ext.groupBy("product", "extension").agg(
        F.count("*").alias("files"), F.sum("size").cast("bigint").alias("bytes"),
        F.coalesce(F.sum("total_rows"), F.lit(0)).cast("bigint").alias("lines"))


def top_k(df: DataFrame, group: str, order: list[F.Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a ``rank`` column.

    A ``row_number() <= k`` filter lets Spark cut each group to ``k`` rows
    before the shuffle, so a huge group never reaches one task whole.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("bigint")) \
        .where(F.col("rank") <= k)


def largest_files(status: DataFrame, k: int = 10) -> DataFrame:
    files = status.where(F.col("total_rows").isNotNull())
    ranked = top_k(files, "product", [F.col("total_rows").desc(), F.col("path").asc()], k)
    return ranked.select("product", "rank", "path", "total_rows")


def line_search(lines: DataFrame, term: str) -> DataFrame:
    """Lines whose lower-cased text contains the lower-cased term literally."""
    hit = F.lower(F.col("log_text")).contains(F.lower(F.lit(term)))
    return lines.where(hit).select("run_key", "path", "row_index", "log_text")


def error_line_context(files: DataFrame, needle: str = "ERROR", radius: int = 2) -> DataFrame:
    """Each line containing ``needle`` with the lines within ``radius`` of it.

    Works on the line array of each file, so no window or shuffle is needed:
    anchors are found with ``filter`` and their context with ``sequence``.
    """
    lines = F.when(is_decodable("content"), split_lines(decoded_text("content")))
    per_file = files.select("path", lines.alias("_lines")).where(F.col("_lines").isNotNull())
    anchors = F.filter(F.sequence(F.lit(1), F.greatest(F.size("_lines"), F.lit(1))),
                       lambda i: (F.size("_lines") > 0)
                       & F.element_at("_lines", i).contains(F.lit(needle)))
    exploded = per_file.select("path", "_lines", F.explode(anchors).alias("anchor_row"))
    span = F.sequence(F.greatest(F.col("anchor_row") - radius, F.lit(1)),
                      F.least(F.col("anchor_row") + radius, F.size("_lines")))
    rows = exploded.select("path", "_lines", "anchor_row", F.explode(span).alias("row_index"))
    return rows.select(
        "path", F.col("anchor_row").cast("bigint"), F.col("row_index").cast("bigint"),
        (F.col("row_index") - F.col("anchor_row")).cast("bigint").alias("offset"),
        F.element_at("_lines", F.col("row_index")).alias("log_text"))


def run_event_span(lines: DataFrame) -> DataFrame:
    timed = lines.select("run_key", event_time("log_text").alias("t")).where(F.col("t").isNotNull())
    return timed.groupBy("run_key").agg(
        F.min("t").alias("first_event"), F.max("t").alias("last_event"),
        F.count("*").alias("timed_lines"))


def level_counts(lines: DataFrame) -> DataFrame:
    timed = lines.where(event_time("log_text").isNotNull())
    level = F.substring_index(F.substring(F.col("log_text"), 25, 1 << 30), " ", 1)
    return timed.groupBy("run_key", level.alias("level")).agg(F.count("*").alias("lines"))


def late_arrivals(run_archive_pairs: DataFrame, one_day_seconds: int = 86400) -> DataFrame:
    typed = run_archive_pairs.withColumn("_ts", upload_ts("upload_time")) \
        .where(F.col("_ts").isNotNull())
    delay = F.timestamp_diff("SECOND", F.col("_ts"), F.col("modification_time")).cast("bigint")
    return typed.select("run_key", F.col("archive_path").alias("path"),
                        delay.alias("delay_seconds")) \
        .withColumn("late", F.col("delay_seconds") > one_day_seconds)


def consecutive_run_diff(run_table: DataFrame, members: DataFrame) -> DataFrame:
    """Members added or removed between consecutive uploads of one bundle.

    Runs are ordered within (username, product, log_bundle) by upload time,
    ties by run key; each run is paired with its predecessor only, so the
    work grows with the number of runs, not with their pairs.
    """
    typed = run_table.withColumn("_ts", upload_ts("upload_time")).where(F.col("_ts").isNotNull())
    w = Window.partitionBy("username", "product", "log_bundle").orderBy("_ts", "run_key")
    pairs = typed.select("run_key", F.lag("run_key").over(w).alias("prev_run_key")) \
        .where(F.col("prev_run_key").isNotNull())
    names = members.select(
        "run_key", F.expr("substring(path, length(run_key) + 2)").alias("member")).distinct()
    cur = pairs.join(names, "run_key").withColumn("_cur", F.lit(True))
    prev = pairs.join(names.withColumnRenamed("run_key", "prev_run_key"), "prev_run_key") \
        .withColumn("_prev", F.lit(True))
    both = cur.join(prev, ["run_key", "prev_run_key", "member"], "full_outer")
    change = F.when(F.col("_prev").isNull(), F.lit("added")) \
        .when(F.col("_cur").isNull(), F.lit("removed"))
    return both.select("run_key", "prev_run_key", "member", change.alias("change")) \
        .where(F.col("change").isNotNull())


def rule_fire_trend(run_table: DataFrame, results: DataFrame) -> DataFrame:
    weeks = run_table.select(
        "run_key", F.date_trunc("week", upload_ts("upload_time")).cast("date").alias("week_start")) \
        .where(F.col("week_start").isNotNull())
    joined = results.join(weeks, "run_key")
    return joined.groupBy("product", "rule_name", "week_start").agg(
        F.count("*").alias("runs_evaluated"),
        _count_if(F.coalesce(F.col("fired"), F.lit(False))).alias("runs_fired"))


def pattern_hit_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("run_key", "pattern_name").agg(
        F.count("*").alias("records"), F.count_distinct("path").alias("files"))


def top_patterns_per_product(records: DataFrame, k: int = 5) -> DataFrame:
    counts = records.groupBy("product", "pattern_name").agg(F.count("*").alias("records"))
    ranked = top_k(counts, "product", [F.col("records").desc(), F.col("pattern_name").asc()], k)
    return ranked.select("product", "rank", "pattern_name", "records")


def _slots(records: DataFrame) -> F.Column:
    return F.array(*[F.struct(F.col(f"key{i}").alias("k"), F.col(f"val{i}").alias("v"))
                     for i in range(1, 11)])


def pattern_value_counts(records: DataFrame) -> DataFrame:
    pairs = records.select("pattern_name", F.explode(_slots(records)).alias("s")) \
        .where(F.col("s.k").isNotNull())
    return pairs.groupBy("pattern_name", F.col("s.k").alias("key_name"),
                         F.col("s.v").alias("value")).agg(F.count("*").alias("records"))


def pattern_records_map(records: DataFrame) -> DataFrame:
    """Each record's slots as one map; a repeated key keeps its lowest slot."""
    keys = F.array(*[F.col(f"key{i}") for i in range(1, 11)])
    # array_position skips null keys, where array_contains would give null
    firsts = F.filter(_slots(records), lambda s, i: F.array_position(keys, s["k"]) == i + 1)
    fields = F.map_from_entries(firsts)
    return records.select("run_key", "path", "row_index", "pattern_name", "schema_file_name",
                          fields.alias("fields"))


def pattern_cooccurrence(records: DataFrame) -> DataFrame:
    """Runs in which two patterns both produced records.

    Pairs are formed among the distinct patterns of one run, which the
    catalog bounds (not the data), so a huge run adds no more pairs than a
    small one.
    """
    present = records.select("run_key", "pattern_name").distinct()
    a = present.select("run_key", F.col("pattern_name").alias("pattern_a"))
    b = present.select("run_key", F.col("pattern_name").alias("pattern_b"))
    pairs = a.join(b, "run_key").where(F.col("pattern_a") < F.col("pattern_b"))
    return pairs.groupBy("pattern_a", "pattern_b").agg(F.count("*").alias("runs"))


def lookup(lines: DataFrame, bundle: str, mode: str = "equal") -> DataFrame:
    """Raw lines of one bundle: ``equal`` compares exactly, ``token`` matches
    bundles that share a lower-cased word with the query."""
    if mode == "equal":
        return lines.where(F.col("log_bundle") == F.lit(bundle))
    if mode == "token":
        return lines.where(F.arrays_overlap(tokens("log_bundle"), tokens(F.lit(bundle))))
    raise ValueError(f"unknown lookup mode {mode!r}; expected 'equal' or 'token'")


def sample(lines: DataFrame, n: int) -> DataFrame:
    """At most ``n`` lines in (path, row_index) order."""
    return lines.orderBy(F.col("path").asc(), F.col("row_index").asc()).limit(n)
