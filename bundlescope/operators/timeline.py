"""One timeline of all log lines of a run, across their time formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bundlescope.functions.columns import upload_ts
from bundlescope.operators.numbering import number_sorted

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_CLOCK = r"(\d{2}):(\d{2}):([0-5]\d)"
_DATED = rf"^(\d{{4}})-(\d{{2}})-(\d{{2}}) {_CLOCK}((?:\.\d{{3}})?)"
_MILLIS = r"^\[(\d{13})\]"
_YEARLESS = rf"^({'|'.join(MONTHS)}) ( [1-9]|[12]\d|3[01]) {_CLOCK}"
#: Years to go back for a date without a year; 29 February can be eight years away.
_YEARS_BACK = 8


def line_time(text: Column, upload: Column) -> Column:
    """The time that a line starts with, or null.

    Known forms are ``2026-03-01 12:00:00`` (milliseconds may follow),
    ``[1772366400000]`` (milliseconds since 1970, UTC) and ``Mar  1 12:00:00``,
    which takes the latest year that doesn't put it after ``upload``.
    """
    head = F.substring(text, 1, 23)

    def group(pattern: str, i: int) -> Column:
        return F.regexp_extract(head, pattern, i)

    dated = F.try_make_timestamp_ntz(
        *(group(_DATED, i).cast("int") for i in range(1, 6)),
        F.concat(group(_DATED, 6), group(_DATED, 7)).cast("decimal(8,3)"))
    seconds = (group(_MILLIS, 1).cast("decimal(13,0)") / 1000).cast("decimal(18,6)")
    since = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") \
        + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    month = F.array_position(F.array(*map(F.lit, MONTHS)), group(_YEARLESS, 1)).cast("int")

    def in_year(back: Column) -> Column:
        return F.try_make_timestamp_ntz(
            F.year(upload) - back, month, F.trim(group(_YEARLESS, 2)).cast("int"),
            group(_YEARLESS, 3).cast("int"), group(_YEARLESS, 4).cast("int"),
            group(_YEARLESS, 5).cast("decimal(8,3)"))

    years = F.transform(F.sequence(F.lit(0), F.lit(_YEARS_BACK)), in_year)
    latest = F.get(F.filter(years, lambda made: made <= upload), F.lit(0))
    return F.when(head.rlike(_DATED), dated).when(head.rlike(_MILLIS), since) \
        .when(head.rlike(_YEARLESS), latest)


def run_timeline(lines: DataFrame) -> DataFrame:
    """run_key, seq, event_time, path, row_index, log_text: the raw ``lines`` of
    each run, numbered by time, then path and row.

    A line without a time, such as a stack frame, takes that of the nearest
    timed line before it in its file; lines before the first time come last.
    """
    file_order = Window.partitionBy("run_key", "path").orderBy("row_index") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = line_time(F.col("log_text"), F.col("_upload"))
    timed = lines.withColumn("_upload", upload_ts("timestamp")) \
        .select("run_key", own.alias("_own"), "path", "row_index", "log_text") \
        .withColumn("event_time", F.last("_own", ignorenulls=True).over(file_order))
    order = [F.asc_nulls_last("event_time"), F.col("path"), F.col("row_index")]
    return number_sorted(timed.drop("_own"), "run_key", order, "seq") \
        .select("run_key", "seq", "event_time", "path", "row_index", "log_text")
