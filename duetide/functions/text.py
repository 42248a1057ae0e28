"""Normalize names and strip code fences from chat replies."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)

# The U flag makes \s match all Unicode whitespace, such as non-breaking spaces. Both patterns are
# anchored, so they are tried once rather than at every position of a long reply.
_AFTER_OPENING_FENCE = r"(?sU)\A\s*+(?:```(?:json)?)?+\s*+(.*\S)?"
_BEFORE_CLOSING_FENCE = r"(?sU)\A(.*\S)?\s*```\z"


def name_key(name: Column | str) -> Column:
    """Lowercase ``name`` and keep only letters and digits; null if the result is empty."""
    return nullif(regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", ""), lit(""))


def unfence(reply: Column) -> Column:
    """Strip surrounding Markdown code fences and whitespace. Either fence may be missing."""
    after_opening = regexp_extract(reply, _AFTER_OPENING_FENCE, 1)
    before_closing = regexp_extract(after_opening, _BEFORE_CLOSING_FENCE, 1)
    return when(after_opening.endswith("```"), before_closing).otherwise(after_opening)
