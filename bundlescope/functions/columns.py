"""Naming, path and time expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator between the parts of an archive file name and of a run key.
SEPARATOR = "###"

#: Text form of an upload time: day first, to the millisecond.
UPLOAD_TIME_FORMAT = "dd-MM-yyyy@HH-mm-ss.SSS"
_UPLOAD_TIME_RE = r"^(\d{2})-(\d{2})-(\d{4})@(\d{2})-(\d{2})-([0-5]\d)\.(\d{3})\z"

#: A standard leading event time: ``yyyy-MM-dd HH:mm:ss.SSS`` (23 characters).
_EVENT_TIME_RE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\.(\d{3})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bundle_name(bundle_file) -> Column:
    """Text before the first ``###``; the whole name when there is none."""
    return F.split_part(_col(bundle_file), F.lit(SEPARATOR), F.lit(1))


def run_key(username, upload_time, product, bundle) -> Column:
    """``user###time###product###bundle``; null when any part is null.

    ``concat`` (unlike ``concat_ws``) never skips a null part.
    """
    sep = F.lit(SEPARATOR)
    return F.concat(_col(username), sep, _col(upload_time), sep,
                    _col(product), sep, _col(bundle))


def _segments(path) -> Column:
    return F.split(_col(path), "/")


def file_name(path) -> Column:
    """Last ``/``-separated segment of a path."""
    return F.try_element_at(_segments(path), F.lit(-1))


def folder_name(path) -> Column:
    """Second-last segment; for a file at an archive root, the run key."""
    return F.try_element_at(_segments(path), F.lit(-2))


def archive_name(path) -> Column:
    """File name of a stored archive: everything after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def path_contains(path, needle) -> Column:
    """Literal, case-insensitive substring test; a null needle never matches."""
    return F.lower(_col(path)).contains(F.lower(_col(needle)))


def tokens(text) -> Column:
    """Lower-cased maximal runs of Unicode letters, digits and underscore."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"([\p{L}\p{N}_]+)"), F.lit(1))


def _strict_timestamp(text: Column, pattern: str, order: tuple[int, ...]) -> Column:
    """Build a TIMESTAMP_NTZ from a text whose shape ``pattern`` checks.

    ``order`` gives the capture groups holding year, month, day, hour,
    minute, second and millisecond.  Impossible dates give null.
    """
    part = [F.regexp_extract(text, pattern, g) for g in order]
    seconds = F.concat(part[5], F.lit("."), part[6]).cast("decimal(8,3)")
    made = F.try_make_timestamp_ntz(part[0].cast("int"), part[1].cast("int"),
                                    part[2].cast("int"), part[3].cast("int"),
                                    part[4].cast("int"), seconds)
    return F.when(text.rlike(pattern), made)


def upload_ts(upload_time) -> Column:
    """Upload time text ``dd-MM-yyyy@HH-mm-ss.SSS`` as TIMESTAMP_NTZ, else null."""
    return _strict_timestamp(_col(upload_time), _UPLOAD_TIME_RE, (3, 2, 1, 4, 5, 6, 7))


def event_time(line) -> Column:
    """Leading ``yyyy-MM-dd HH:mm:ss.SSS`` of a log line as TIMESTAMP_NTZ, else null."""
    head = F.substring(_col(line), 1, 23)
    return _strict_timestamp(head, _EVENT_TIME_RE, (1, 2, 3, 4, 5, 6, 7))


def extension(name) -> Column:
    """Lower-cased text after the last ``.``; '' with no ``.`` or only a leading one."""
    name = _col(name)
    last = F.substring_index(name, ".", -1)
    has_ext = F.instr(F.substring(name, 2, 1 << 30), ".") > 0
    return F.when(has_ext, F.lower(last)).otherwise(F.lit(""))
