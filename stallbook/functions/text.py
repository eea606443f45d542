"""Text helpers that stay inside the JVM (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Java regular expressions see it: \p{IsWhite_Space}
# covers spaces, tabs, line breaks, no-break and other space characters.
_WS = r"\p{IsWhite_Space}+"


def word_count(text) -> Column:
    """Number of maximal runs of non-white-space characters; NULL for NULL."""
    t = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(t, rf"^{_WS}|{_WS}$", "")
    return F.when(t.isNull(), None).when(trimmed == "", 0).otherwise(
        F.size(F.split(trimmed, _WS))
    )
