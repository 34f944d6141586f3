"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from bundlescope.functions.columns import (
    SEPARATOR, archive_name, bundle_name, event_time, extension, file_name,
    folder_name, path_contains, run_key, tokens, upload_ts,
)
from bundlescope.functions.text import decoded_text, is_decodable, split_lines

__all__ = [
    "SEPARATOR", "archive_name", "bundle_name", "event_time", "extension",
    "file_name", "folder_name", "path_contains", "run_key", "tokens",
    "upload_ts", "decoded_text", "is_decodable", "split_lines",
]
