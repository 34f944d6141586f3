"""Shared fixtures: one local Spark session and small archive builders."""

from __future__ import annotations

import io
import os
import zipfile
from datetime import datetime

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers import the package from the source tree.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from bundlescope.session import build_session
    session = build_session("local[4]", shuffle_partitions=8,
                            checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")),
                            **{"spark.ui.showConsoleProgress": "false"})
    yield session
    session.stop()


def make_zip(members: dict[str, bytes | dict]) -> bytes:
    """A zip whose members are bytes, or nested zips given as dicts."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, body in members.items():
            if isinstance(body, dict):
                body = make_zip(body)
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, body)
    return buf.getvalue()


WHEN = datetime(2026, 3, 1, 12, 0, 0)


def archives_df(spark, archives: dict[str, bytes]):
    rows = [(path, WHEN, len(body), bytearray(body)) for path, body in archives.items()]
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def requests_df(spark, rows: list[tuple]):
    """Rows of (request_id, username, upload_time, product, bundle_file)."""
    full = [(*r, WHEN, "web") for r in rows]
    return spark.createDataFrame(
        full, "request_id bigint, username string, upload_time string, product string, "
              "bundle_file string, received_at timestamp_ntz, channel string")
