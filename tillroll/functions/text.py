"""String helpers shared by the cleaning, mapping and reporting jobs.

All helpers build JVM-side Column expressions, so they stay inside whole-stage
code generation. Trimming follows the receipt apps' convention of removing any
whitespace (tabs, newlines, no-break spaces), not only ASCII blanks, which is
what Spark's own ``trim`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^[\s\u00a0\ufeff]+|[\s\u00a0\ufeff]+$"


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def fold(c: Column) -> Column:
    """Case- and padding-insensitive key: trimmed and lower-cased."""
    return F.lower(trim_ws(c))


def empty_to_null(c: Column) -> Column:
    """NULL for NULL or the empty string, else the value unchanged."""
    return F.when(c != "", c)


def blank_to_null(c: Column) -> Column:
    """Trimmed value, NULL when nothing is left."""
    t = trim_ws(c)
    return F.when(t != "", t)


def is_blank(c: Column) -> Column:
    """True for NULL, empty or all-whitespace text."""
    return F.coalesce(trim_ws(c) == "", F.lit(True))


def join_when_all(parts: list[Column], sep: str) -> Column:
    """Join parts with ``sep``; NULL when any part is NULL (SQL ``||`` semantics)."""
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit(sep), p)
    return out


def uuid_from(*cols: Column) -> Column:
    """Deterministic UUID-shaped id from the SHA-256 of a natural key.

    Re-running a job over the same input yields the same ids, so writes are
    idempotent and reruns add no duplicates.
    """
    h = F.sha2(F.concat_ws("\u0001", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
