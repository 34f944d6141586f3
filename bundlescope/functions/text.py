"""Decoding file bytes and splitting them into lines, on the JVM.

Lines end at ``\\r\\n``, ``\\r`` or ``\\n`` only; the one empty piece after a
final terminator is dropped, so empty content has no lines and ``"\\n"`` has
one empty line.  Other separators (U+0085, U+2028, U+000B) stay inside lines.
Content is UTF-8 after one optional byte-order mark; content that is not
valid UTF-8 has no lines at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE_BREAK = r"\r\n|\r|\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(content) -> Column:
    """Drop one leading UTF-8 byte-order mark from binary content."""
    content = _col(content)
    has_bom = F.substring(content, 1, 3) == F.lit(bytearray(b"\xef\xbb\xbf"))
    return F.when(has_bom, F.substring(content, 4, 1 << 30)).otherwise(content)


def decoded_text(content) -> Column:
    """Content as text after dropping a byte-order mark (bytes kept as they are)."""
    return strip_bom(content).cast("string")


def is_decodable(content) -> Column:
    """True when the content (after a byte-order mark) is valid UTF-8."""
    return F.is_valid_utf8(decoded_text(content))


def split_lines(text) -> Column:
    """Array of the lines of a text, per the module rules."""
    parts = F.split(_col(text), _LINE_BREAK, -1)
    last_empty = F.try_element_at(parts, F.lit(-1)) == F.lit("")
    return F.when(last_empty, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
