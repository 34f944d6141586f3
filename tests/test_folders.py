"""Archives read from folders, in byte ranges."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bundlescope.sources.archives import unpack
from bundlescope.sources.folders import ArchiveFolderReader, unpack_folder
from tests.conftest import archives_df, make_zip


def _noise(seed: int, size: int) -> bytes:
    return random.Random(seed).randbytes(size)


def _broken(archive: bytes, content: bytes) -> bytes:
    """The archive with one byte of a stored member changed."""
    at = archive.index(content[100:140])
    return archive[:at] + bytes([archive[at] ^ 1]) + archive[at + 1:]


MEMBERS = {f"logs/{i}.bin": _noise(i, 3000) for i in range(30)}
LARGE = make_zip({**MEMBERS, "n.zip": {"x.log": b"x\n", "deeper.zip": {"y.log": b"y\n"}}, "d/": b"", "e.log": b""})
ARCHIVES = {
    "/large.zip": LARGE,
    "/_hidden/.a#%20 b.zip": make_zip({"_f": b"1\n", ".g": b""}),
    "/broken.zip": _broken(LARGE, MEMBERS["logs/20.bin"]),
    "/unsafe.zip": make_zip({**MEMBERS, "../x": b"1"}),
    "/bomb.zip": make_zip({**MEMBERS, "zeros": b"\0" * (2 << 20)}),
    "/cut.zip": LARGE[:50_000],
    "/none.zip": b"",
    "/no_members.zip": make_zip({}),
}
SLICE = 25_000


def _save(folder) -> str:
    for path, body in ARCHIVES.items():
        (folder / path[1:]).parent.mkdir(parents=True, exist_ok=True)
        (folder / path[1:]).write_bytes(body)
    return str(folder)


def test_folder_equals_archives_unpacked_whole(spark, tmp_path):
    columns = ["archive_path", "kind", "member", "depth", "size", "compressed_size", "readable", "members",
               "nested_archives", "max_depth", "expanded_bytes", "issues", F.sha2("content", 256)]
    want = sorted(map(tuple, unpack(archives_df(spark, ARCHIVES)).select(*columns).collect()), key=repr)
    folder = _save(tmp_path)
    for size in (SLICE, 1 << 30):
        got = unpack_folder(spark, folder, size)
        assert sorted(map(tuple, got.select(*columns).collect()), key=repr) == want
        assert got.where("kind = 'archive' and readable = (error is not null)").count() == 0


def test_large_archive_is_read_by_several_tasks(tmp_path):
    reader = ArchiveFolderReader(_save(tmp_path), SLICE)
    readers = {}
    for task, partition in enumerate(reader.partitions()):
        assert sum(end - start for _, _, start, end in partition.slices) <= SLICE
        for batch in reader.read(partition):
            for row in batch.select(["archive_path", "kind", "member"]).to_pylist():
                if row["archive_path"] == "/large.zip" and row["kind"] == "file":
                    readers.setdefault(row["member"], []).append(task)
    assert len(readers) == 33 and all(len(tasks) == 1 for tasks in readers.values())
    assert len({tasks[0] for tasks in readers.values()}) > 2


def test_empty_folder(spark, tmp_path):
    assert unpack_folder(spark, str(tmp_path)).count() == 0
