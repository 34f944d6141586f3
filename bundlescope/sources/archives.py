"""Unpacking zip archives on executors.

Spark has no zip reader, so this is the one place where Python runs per row: ``mapInArrow``
receives batches of ``(path, content)`` rows and yields, for each archive, one
``archive`` summary row and, when the archive is readable whole, one ``file``
row per member.  Everything downstream (line splitting, joins, aggregation) is
built-in Spark work on the rows produced here.

An archive is checked first, reading its members in chunks; only then are its
members sent on, in batches of about ``BATCH_BYTES``.  So memory is bounded by
the archive and its largest member, not by what the archive expands to.

Rules:

* members are listed at any depth; a member whose name ends in ``.zip`` (any
  case) is opened as an archive and replaced by its members, named
  ``<its name>/<inner name>``, for up to three archive levels;
* directory entries are skipped; empty, hidden and ``_`` files count;
* an archive that cannot be read whole (empty, truncated, not a zip, a CRC
  error, nesting deeper than three levels, or a member name that starts with
  ``/`` or has a ``..`` segment) yields its summary row with an ``error`` and
  no member rows;
* the summary row also lists safety ``issues`` found at any depth, also below
  the third level and after a damaged member: ``unreadable`` (a directory
  cannot be read), ``unsafe_name`` and ``high_ratio`` (a member larger than
  1 MiB that is more than 100 times its compressed size).
"""

from __future__ import annotations

import functools
import hashlib
import io
import time
import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_ARCHIVE_LEVELS = 3
HIGH_RATIO_MIN_BYTES = 1 << 20
HIGH_RATIO_FACTOR = 100

ISSUE_UNREADABLE = "unreadable"
ISSUE_UNSAFE_NAME = "unsafe_name"
ISSUE_HIGH_RATIO = "high_ratio"

#: Member bytes held at once: sent to Spark together, or kept from the check.
BATCH_BYTES = 32 << 20
_CHUNK = 1 << 20

KIND_ARCHIVE = "archive"
KIND_FILE = "file"

ENTRY_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("compressed_size", T.LongType()),
    T.StructField("read_ms", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("members", T.LongType()),
    T.StructField("nested_archives", T.LongType()),
    T.StructField("max_depth", T.LongType()),
    T.StructField("expanded_bytes", T.LongType()),
    T.StructField("issues", T.ArrayType(T.StringType())),
])


#: The byte range of an archive whose members one task reads; None for all.
Span = tuple[float, float] | None


def _members(archive: zipfile.ZipFile, span: Span) -> list[zipfile.ZipInfo]:
    """The directory entries whose data starts within ``span``."""
    return [i for i in archive.infolist() if span is None or span[0] <= i.header_offset < span[1]]


class _ArchiveScan:
    """What one walk over an archive and its nested archives found."""

    def __init__(self, keep_content: bool) -> None:
        self.files: list[tuple] = []
        self.bodies: list[bytes] | None = [] if keep_content else None
        self.held = 0
        self.nested = 0
        self.max_depth = 1
        self.issues: set[str] = set()
        self.error: str | None = None
        self.too_deep = False
        self.opened: set[bytes] = set()

    def fail(self, what: str, exc: Exception) -> None:
        self.error = self.error or f"unreadable {what}: {type(exc).__name__}: {exc}"

    def check(self, archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> None:
        """Read a member to its end, keeping it only while little is held."""
        chunks = []
        with archive.open(info) as member:
            while chunk := member.read(_CHUNK):
                self.held += len(chunk)
                if self.held > BATCH_BYTES:
                    self.bodies = None
                if self.bodies is None:
                    chunks.clear()
                else:
                    chunks.append(chunk)
        if self.bodies is not None:
            self.bodies.append(b"".join(chunks))

    def walk(self, file: BinaryIO, prefix: str, level: int, span: Span = None) -> None:
        try:
            archive = zipfile.ZipFile(file)
            infos = _members(archive, span)
        except Exception as exc:
            self.issues.add(ISSUE_UNREADABLE)
            self.fail(f"archive {prefix or '/'}", exc)
            return
        self.max_depth = max(self.max_depth, level)
        for info in infos:
            name = info.filename
            if name.startswith("/") or ".." in name.split("/"):
                self.issues.add(ISSUE_UNSAFE_NAME)
            if (info.file_size > HIGH_RATIO_MIN_BYTES
                    and info.file_size > HIGH_RATIO_FACTOR * info.compress_size):
                self.issues.add(ISSUE_HIGH_RATIO)
            if name.endswith("/"):
                continue
            nested = name.lower().endswith(".zip")
            started = time.perf_counter()
            try:
                if nested:
                    body = archive.read(info)
                else:
                    self.check(archive, info)
            except Exception as exc:
                self.fail(f"member {prefix}{name}", exc)
                continue
            read_ms = int((time.perf_counter() - started) * 1000)
            if nested:
                self.nested += 1
                if level >= MAX_ARCHIVE_LEVELS:
                    # looked at for its issues only, each content once: it may hold itself
                    self.too_deep = True
                    digest = hashlib.sha256(body).digest()
                    if digest in self.opened:
                        continue
                    self.opened.add(digest)
                self.walk(io.BytesIO(body), prefix + name + "/", level + 1)
            else:
                self.files.append((prefix + name, level, info.file_size, info.compress_size,
                                   read_ms))


def _member_bodies(file: BinaryIO, span: Span = None) -> Iterator[bytes]:
    """The members of a readable archive one by one, in the order of the check."""
    archive = zipfile.ZipFile(file)
    for info in _members(archive, span):
        if info.filename.endswith("/"):
            continue
        body = archive.read(info)
        if info.filename.lower().endswith(".zip"):
            yield from _member_bodies(io.BytesIO(body))
        else:
            yield body


def entry_rows(path: str, file: BinaryIO | None, keep_content: bool = True, span: Span = None) -> Iterator[dict]:
    """The summary row of an archive (None: an empty file), then its member rows
    if it is readable.  With a ``span``, both cover only the members in it."""
    scan = _ArchiveScan(keep_content)
    if file is not None:
        scan.walk(file, "", 1, span)
    else:
        scan.issues.add(ISSUE_UNREADABLE)
        scan.error = "unreadable archive: empty file"
    if scan.error is None and ISSUE_UNSAFE_NAME in scan.issues:
        scan.error = "unsafe member name (absolute or with a .. segment)"
    if scan.error is None and scan.too_deep:
        scan.error = f"archives nested deeper than {MAX_ARCHIVE_LEVELS} levels"
    readable = scan.error is None
    summary = {"archive_path": path, "kind": KIND_ARCHIVE, "error": scan.error,
               "read_ms": sum(f[4] for f in scan.files), "readable": readable,
               "issues": sorted(scan.issues)}
    if not readable:
        yield summary
        return
    yield {**summary, "members": len(scan.files), "nested_archives": scan.nested,
           "max_depth": scan.max_depth, "expanded_bytes": sum(f[2] for f in scan.files)}
    if not keep_content:
        bodies = (None for _ in scan.files)
    else:
        bodies = scan.bodies if scan.bodies is not None else _member_bodies(file, span)
    for (name, depth, size, packed, read_ms), body in zip(scan.files, bodies):
        yield {"archive_path": path, "kind": KIND_FILE, "member": name, "depth": depth,
               "size": size, "compressed_size": packed, "read_ms": read_ms, "content": body,
               "readable": True}


_ARROW_TYPES = {T.StringType(): pa.string(), T.IntegerType(): pa.int32(), T.LongType(): pa.int64(),
                T.BinaryType(): pa.binary(), T.BooleanType(): pa.bool_(),
                T.ArrayType(T.StringType()): pa.list_(pa.string())}


def entry_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Entry rows as record batches of about ``BATCH_BYTES``."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r.get(f.name) for r in ready], _ARROW_TYPES[f.dataType]) for f in ENTRY_SCHEMA.fields],
            names=ENTRY_SCHEMA.names)

    ready, held = [], 0
    for row in rows:
        ready.append(row)
        held += len(row.get("content") or b"")
        if held >= BATCH_BYTES or len(ready) >= 1000:
            yield batch()
            ready, held = [], 0
    if ready:
        yield batch()


def _unpack_batches(batches: Iterator[pa.RecordBatch], keep_content: bool,
                    keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            archive = batch.slice(i, 1)
            data = archive.column("content")[0].as_py()
            rows = entry_rows(archive.column("path")[0].as_py(), io.BytesIO(data) if data else None, keep_content)
            for entries in entry_batches(rows):
                same = pa.array([0] * entries.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    entries.columns + [archive.column(name).take(same) for name in keep],
                    names=[*ENTRY_SCHEMA.names, *keep])


def unpack(archives: DataFrame, keep_content: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Unpack ``archives`` (``path``, ``content``) into summary and member rows.

    Every row also carries the ``keep`` columns of its archive.  One archive is
    handled by one task, which has all its bytes; archives are spread over tasks
    by the scan's own partitioning.  :mod:`bundlescope.sources.folders` reads
    archives of any size from files.  With ``keep_content=False`` every member is
    still read and checked, but its bytes are not carried further, for jobs that
    only need the listing.
    """
    keep = list(keep or [])
    fn = functools.partial(_unpack_batches, keep_content=keep_content, keep=keep)
    schema = T.StructType(ENTRY_SCHEMA.fields + [archives.schema[c] for c in keep])
    return archives.select("path", "content", *keep).mapInArrow(fn, schema)
