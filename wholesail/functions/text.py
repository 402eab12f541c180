"""Text expressions, all built from JVM-side Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by normalize_text: ASCII letters, digits, the Latin-1 letters
# from À to ÿ, and the space.
NORMALIZE_KEEP_PATTERN = r"[^a-zA-Z0-9À-ÿ ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_string(c: Column | str) -> Column:
    """Trim leading and trailing spaces; an empty result becomes NULL. Case is kept."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


def normalize_text(c: Column | str) -> Column:
    """NULL to '', lower case, every character outside the kept set to one space, trim.

    Accents and runs of spaces stay, so 'Pão-de-Ló, 1kg' becomes 'pão de ló  1kg'.
    """
    text = F.lower(F.coalesce(_col(c).cast("string"), F.lit("")))
    return F.trim(F.regexp_replace(text, NORMALIZE_KEEP_PATTERN, " "))


def contains_term(text: Column | str, term: Column | str, min_len: int) -> Column:
    """True when ``term`` has at least ``min_len`` characters and occurs in ``text``."""
    t = _col(term)
    return (F.length(t) >= F.lit(min_len)) & (F.instr(_col(text), t) > 0)


def concat_fields(cols: list[Column | str], sep: str = " ") -> Column:
    """Join the non-NULL values with ``sep``."""
    return F.concat_ws(sep, *[_col(c) for c in cols])
