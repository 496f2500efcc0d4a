"""Text helpers for names shown in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space for Java regular expressions.
_SPACE = r"(?U)\s+"
_EDGES = r"(?U)^\s+|\s+$"


def normalize_name(name: Column) -> Column:
    """Trim, collapse inner white space to one space and lower-case (Unicode)."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, _EDGES, ""), _SPACE, " "))
