"""Text column helpers: white space, null tokens, output cleaning, LIKE terms."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space (str.isspace()),
# written as a Java regex class so the trim runs inside whole-stage codegen.
WS_CLASS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Cell texts that mean "no value" besides blank ones, in any case.
NULL_TOKENS = ["null", "none", "n/a", "na", "-"]
NULL_TOKEN_RE = rf"^{WS_CLASS}*+(?i:{'|'.join(NULL_TOKENS)})?+{WS_CLASS}*+\z"

# Output limit of the unified text columns, in code points.
TEXT_LIMIT = 500


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def null_token(col: Column) -> Column:
    """Trim a cell; empty or null-like tokens (any case) become NULL."""
    return F.when(col.rlike(NULL_TOKEN_RE), F.lit(None)).otherwise(strip_ws(col))


def clean_text(col: Column, limit: int = TEXT_LIMIT) -> Column:
    """Trim, cut to ``limit`` code points, and turn blank into NULL."""
    cut = F.substring(strip_ws(col), 1, limit)
    return F.nullif(cut, F.lit(""))


def clean_tag_list(col: Column) -> Column:
    """A tag array without NULL, empty or blank items, the rest trimmed.

    Order and duplicates stay; an empty result is NULL.
    """
    trimmed = F.transform(col, lambda t: strip_ws(t))
    kept = F.filter(trimmed, lambda t: t.isNotNull() & (t != ""))
    return F.when(F.size(kept) > 0, kept)


def split_tag_text(col: Column) -> Column:
    """Tag text split on commas, each piece trimmed, empty pieces dropped."""
    return clean_tag_list(F.split(col, ","))


def like_term(term: str) -> str:
    """A search term as a ``%term%`` LIKE pattern.

    ``%`` and ``_`` inside the term keep their wildcard meaning.  A backslash
    escapes only ``%``, ``_`` or another backslash; before any other
    character (or at the end) it is dropped, since Spark rejects such
    escapes.
    """
    cleaned = re.sub(r"\\(?![%_\\])", "", term)
    return f"%{cleaned}%"
