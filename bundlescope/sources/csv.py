"""CSV exchange files that carry log text through unchanged.

Spark's CSV defaults trim spaces and turn empty strings into nulls.  These
options keep both apart: a null is written as an unquoted empty field and an
empty string as ``""``; on reading, an unquoted empty field maps to a marker
of one NUL character, so it alone becomes null.  Quotes are doubled, backslashes
are plain characters, and every column is read as text without type inference.
(A row whose every column is null is an empty line, which readers skip; result
tables always have a non-null key.)

Every row is one line, so that many tasks can read one large file.  Characters
that would break this are written as the character U+0001 and a letter: ``n`` for
a line feed, ``r`` for a carriage return, ``1`` for U+0001 itself, ``0`` for NUL,
which means null when alone and is lost before a quote.  Blank values start with
U+0001 and ``_``, since readers skip blank lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NULL = "\u0000"
_ESCAPE = "\u0001"
_LETTERS = {_ESCAPE: "1", _NULL: "0", "\n": "n", "\r": "r"}

ROWS_PER_FILE = 1_000_000

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": _NULL, "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "inferSchema": "false", "mode": "FAILFAST",
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as text (decimal numbers, no separators)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def _escaped(value: Column) -> Column:
    for char, letter in _LETTERS.items():
        value = F.replace(value, F.lit(char), F.lit(_ESCAPE + letter))
    return F.when(value.rlike(r"^[\x02-\x20]+\z"), F.concat(F.lit(_ESCAPE + "_"), value)).otherwise(value)


def _plain(value: Column) -> Column:
    value = F.replace(value, F.lit(_ESCAPE + "_"), F.lit(""))
    for char, letter in reversed(_LETTERS.items()):
        value = F.replace(value, F.lit(_ESCAPE + letter), F.lit(char))
    return value


def write_csv(df: DataFrame, path: str, compression: str = "none") -> str:
    """Write ``df`` as CSV with a header, replacing ``path``; returns ``'Done'``.

    A compressed file (``gzip``) is read by one task, so those hold at most
    ROWS_PER_FILE rows."""
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    lines = df.select(*[_escaped(F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns])
    lines.write.mode("overwrite").options(
        **WRITE_OPTIONS, compression=compression,
        maxRecordsPerFile=0 if compression == "none" else ROWS_PER_FILE).csv(path)
    return "Done"


def read_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a CSV with a header row, every column as text.

    ``multi_line`` is for files of other programs, whose quoted values may hold
    line breaks; each such file is read by one task.
    """
    df = spark.read.options(**READ_OPTIONS, multiLine=multi_line).csv(path)
    return df.select(*[_plain(F.col(c)).alias(c) for c in df.columns])
