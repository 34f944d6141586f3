"""Folders of zip archives, read as files.

``binaryFile`` gives whole files as single values, of 2 GB at most, and leaves
out names that start with ``_`` or ``.``.  The data source here lists every file
and cuts large archives into byte ranges.  A task opens the archive, reads the
directory at its end, and unpacks the members whose data starts in its range, so
that many tasks share a large archive and none holds more than a range or a member
of it.

An archive counts only if it is readable whole, which no single task can tell.
:func:`unpack_folder` therefore writes what the tasks found to the shared scratch
folder and then leaves out the members of archives that failed in any range.

Files are opened through ``pyarrow.fs``: local and mounted paths, ``hdfs://``,
``s3://`` and ``gs://``.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from bundlescope.operators.joins import small_side
from bundlescope.session import scratch_dir
from bundlescope.sources.archives import ENTRY_SCHEMA, KIND_ARCHIVE, KIND_FILE, entry_batches, entry_rows

#: Archive bytes that one task reads.
SLICE_BYTES = 128 << 20
#: What opening a file costs, in bytes read; it bounds the small files of a task.
OPEN_COST = 4 << 20


@dataclass
class ArchiveSlices(InputPartition):
    """The work of one task: (path, length, start, end) of archive byte ranges."""

    slices: list[tuple[str, int, int, int]]


class ArchiveFolderReader(DataSourceReader):
    def __init__(self, folder: str, slice_bytes: int) -> None:
        self.folder, self.slice_bytes = folder, slice_bytes

    def partitions(self) -> list[ArchiveSlices]:
        """Ranges of large archives, and small archives together, of about
        ``slice_bytes`` a task."""
        files, root = fs.FileSystem.from_uri(self.folder)
        found = files.get_file_info(fs.FileSelector(root, recursive=True))
        tasks, ready, cost = [], [], 0
        for info in sorted((i for i in found if i.type == fs.FileType.File), key=lambda i: i.path):
            for start in range(0, max(info.size, 1), self.slice_bytes):
                end = min(start + self.slice_bytes, info.size)
                if ready and cost + end - start > self.slice_bytes:
                    tasks.append(ArchiveSlices(ready))
                    ready, cost = [], 0
                ready.append((info.path, info.size, start, end))
                cost += end - start + OPEN_COST
        return [*tasks, ArchiveSlices(ready)]

    def read(self, partition: ArchiveSlices) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(self.folder)
        for path, length, start, end in partition.slices:
            name = "/" + path[len(root):].lstrip("/")
            if length == 0:
                yield from entry_batches(entry_rows(name, None))
                continue
            # a damaged directory can place a member outside the file: the first or last range takes it
            span = (start if start > 0 else float("-inf"), end if end < length else float("inf"))
            with files.open_input_file(path) as file:
                # an archive of one range is fetched at once
                source = io.BytesIO(file.read()) if end - start == length else file
                yield from entry_batches(entry_rows(name, source, span=span))


class ArchiveFolder(DataSource):
    """``spark.read.format("archive_folder").load(folder)``: summary and member
    rows of every byte range of the archives below a folder.  The option
    ``sliceBytes`` sets the length of a range."""

    @classmethod
    def name(cls) -> str:
        return "archive_folder"

    def schema(self):
        return ENTRY_SCHEMA

    def reader(self, schema) -> ArchiveFolderReader:
        return ArchiveFolderReader(self.options["path"], int(self.options.get("sliceBytes", SLICE_BYTES)))


def whole_archives(slices: DataFrame) -> DataFrame:
    """One summary row per archive from those of its byte ranges."""
    found = slices.where(F.col("kind") == KIND_ARCHIVE).groupBy("archive_path", "kind").agg(
        F.min("error").alias("error"), F.sum("read_ms").alias("read_ms"), F.every("readable").alias("readable"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("issues")))).alias("issues"),
        F.sum("members").alias("members"), F.sum("nested_archives").alias("nested_archives"),
        F.max("max_depth").alias("max_depth"), F.sum("expanded_bytes").alias("expanded_bytes"))
    counts = [F.when(F.col("readable"), F.col(c)).alias(c)
              for c in ("members", "nested_archives", "max_depth", "expanded_bytes")]
    return found.select("archive_path", "kind", "error", "read_ms", "readable", "issues", *counts)


def unpack_folder(spark: SparkSession, folder: str, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Summary and member rows of every file below ``folder``, taken as a zip
    archive, as :func:`bundlescope.sources.archives.unpack` gives them.

    ``archive_path`` is the path below the folder, with a leading ``/``.
    """
    spark.dataSource.register(ArchiveFolder)
    staging = scratch_dir(spark, "archive-slices")
    spark.read.format("archive_folder").option("sliceBytes", slice_bytes).load(folder).write.parquet(staging)
    slices = spark.read.schema(ENTRY_SCHEMA).parquet(staging)
    archives = whole_archives(slices)
    failed = small_side(archives.where(~F.col("readable")).select("archive_path"))
    members = slices.where(F.col("kind") == KIND_FILE).join(failed, "archive_path", "left_anti")
    return members.unionByName(archives, allowMissingColumns=True)
