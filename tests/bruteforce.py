"""Plain-Python statements of the job rules, used as oracles in tests.

They read the Parquet tables with pyarrow and unpack archives with zipfile,
sharing no code with the Spark jobs.
"""

from __future__ import annotations

import io
import os
import zipfile

import pyarrow.parquet as pq

SEP = "###"


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def runs(folder: str) -> dict[str, dict]:
    out = {}
    for r in table(folder, "upload_requests"):
        ident = (r["username"], r["upload_time"], r["product"], r["bundle_file"])
        if any(v is None for v in ident):
            continue
        bundle = r["bundle_file"].split(SEP)[0]
        key = SEP.join([r["username"], r["upload_time"], r["product"], bundle])
        out[key] = {"username": r["username"], "upload_time": r["upload_time"],
                    "product": r["product"], "log_bundle": bundle, "bundle_file": r["bundle_file"]}
    return out


class Bad(Exception):
    pass


def walk(data: bytes, prefix: str = "", level: int = 1) -> list[tuple[str, bytes]]:
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
        infos = zf.infolist()
    except Exception as exc:
        raise Bad(str(exc))
    out = []
    for info in infos:
        name = info.filename
        if name.startswith("/") or ".." in name.split("/"):
            raise Bad("unsafe")
        if name.endswith("/"):
            continue
        try:
            body = zf.read(info)
        except Exception as exc:
            raise Bad(str(exc))
        if name.lower().endswith(".zip"):
            if level >= 3:
                raise Bad("deep")
            out += walk(body, prefix + name + "/", level + 1)
        else:
            out.append((prefix + name, body))
    return out


def unpacked(folder: str) -> dict[str, list[tuple[str, bytes]] | None]:
    """archive path -> members, or None when it cannot be read whole."""
    out = {}
    for a in table(folder, "bundle_archives"):
        try:
            out[a["path"]] = walk(a["content"]) if a["content"] else None
        except Bad:
            out[a["path"]] = None
    return out


def lines_of(data: bytes) -> list[str] | None:
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    parts = text.split("\n")
    if parts and parts[-1] == "":
        parts.pop()
    return parts


def files(folder: str) -> list[dict]:
    """Member files of every run: run_key, path, product, content."""
    rs = runs(folder)
    arch = unpacked(folder)
    out = []
    for key, run in rs.items():
        for path, members in arch.items():
            if path.rsplit("/", 1)[-1] != run["bundle_file"] or members is None:
                continue
            for name, body in members:
                out.append({"run_key": key, "path": f"{key}/{name}", "product": run["product"],
                            "content": body, **run})
    return out


def catalog(folder: str) -> list[dict]:
    return table(folder, "pattern_catalog")


def matches(folder: str) -> list[tuple]:
    out = []
    pats = [p for p in catalog(folder) if p["pattern_level"] == "Global"]
    for f in files(folder):
        low = f["path"].lower()
        for p in pats:
            if p["product"] != f["product"] or p["folder"] is None or p["file_name"] is None:
                continue
            if p["folder"].lower() in low and p["file_name"].lower() in low:
                out.append((f["path"], p["folder"], p["file_name"], f["run_key"], p["pattern_name"]))
    return out
