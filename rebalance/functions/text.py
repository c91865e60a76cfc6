"""Text cleaning used by grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of any Unicode white space, including no-break
# spaces, which Java's \s does not match without the UNICODE_CHARACTER_CLASS flag.
_EDGE_SPACE = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"


def normalize_label_text(col: Column | str) -> Column:
    """Trim all Unicode white space from both ends and lower-case; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))
