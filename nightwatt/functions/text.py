"""Text comparison and width rules.

The billing system compares text ignoring letter case and trailing blanks, and never
trims at the source. Keys here follow that: ``loose_key`` folds a value to lower case
without trailing blanks; leading blanks still count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightwatt.schemas import LIGHTING_PREFIX


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loose_key(c, exact: bool = False) -> Column:
    """Lower case without trailing blanks; NULL stays NULL. With ``exact`` the text
    is compared as it is stored."""
    return _col(c) if exact else F.lower(F.rtrim(_col(c)))


def upper_key(c) -> Column:
    """Upper case without trailing blanks (rate codes are written in upper case)."""
    return F.upper(F.rtrim(_col(c)))


def loose_equals(c, value: str, exact: bool = False) -> Column:
    """True when ``c`` equals ``value`` ignoring case and trailing blanks (``exact``:
    as stored); NULL is false."""
    target = value if exact else value.rstrip(" ").lower()
    return F.coalesce(loose_key(c, exact) == F.lit(target), F.lit(False))


def trimmed_length(c) -> Column:
    """Character length not counting trailing blanks."""
    return F.length(F.rtrim(_col(c)))


def cut(c, width: int | None) -> Column:
    """Keep the first ``width`` characters; NULL stays NULL."""
    c = _col(c)
    return c if width is None else F.substring(c, 1, width)


def is_lighting_tag(c, prefix: str = LIGHTING_PREFIX, exact: bool = False) -> Column:
    """True when the asset tag starts with the lighting prefix in any letter case
    (``exact``: only as written).

    Written as an OR of ``startswith`` over the case variants of the prefix so that
    the predicate reaches the Parquet scan as pushed filters.
    """
    c = _col(c)
    variants = [prefix] if exact else sorted({"".join(p) for p in _case_variants(prefix.lower())})
    cond = None
    for v in variants:
        term = c.startswith(v)
        cond = term if cond is None else (cond | term)
    return cond


def _case_variants(text: str):
    if not text:
        yield ""
        return
    head, rest = text[0], text[1:]
    for tail in _case_variants(rest):
        for h in {head.lower(), head.upper()}:
            yield h + tail
