"""Text tokens for search and term statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order; accents are kept.

    Tokens are cut out first: lower-casing can turn a letter into a letter and
    a mark, which would end a token there.
    """
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0), F.lower)
