"""Column expressions for county codes, counts and names.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_as_string(c, pad_to: int | None = None) -> Column:
    """A county code as text; with ``pad_to``, shorter codes are left-padded with zeros.

    Codes already as long as ``pad_to`` are kept whole (``lpad`` alone would cut them).
    """
    s = _col(c).cast("string")
    if pad_to is None:
        return s
    return pad_code(s, pad_to)


def pad_code(c, width: int = 5) -> Column:
    """Left-pad codes shorter than ``width`` with '0'; longer codes and NULL stay."""
    s = _col(c)
    return F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s)


def code_prefix(c, width: int = 2) -> Column:
    """The first ``width`` characters of a code (its state part); NULL stays NULL."""
    return F.substring(_col(c), 1, width)


def upper_key(c) -> Column:
    """Upper-case a join key, leaving spaces, accents and footnote marks alone."""
    return F.upper(_col(c))


def code5(c) -> Column:
    """The five-digit county code of a stored ``fips_county`` text, or NULL.

    Surrounding spaces and one trailing '.0' are removed; a result of 1 to 5 ASCII
    digits is left-padded to five, anything else (such as 'nan') gives NULL.
    """
    s = F.regexp_replace(F.trim(_col(c)), r"\.0\z", "")
    return F.when(s.rlike(r"^[0-9]{1,5}\z"), F.lpad(s, 5, "0"))


def digits_or_null(c, strip_commas: bool = False, trim: bool = False) -> Column:
    """A count written as plain ASCII digits, as bigint; anything else gives NULL."""
    s = _col(c)
    if trim:
        s = F.trim(s)
    if strip_commas:
        s = F.regexp_replace(s, ",", "")
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))


def collapse_spaces(c) -> Column:
    """Runs of Unicode white space (tabs and no-break spaces too) as one space, trimmed."""
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def strip_footnotes(c) -> Column:
    """Remove footnote marks such as '[3]' or '[d]'."""
    return F.regexp_replace(_col(c), r"\[[\p{L}\p{N}]+\]", "")


def norm_name(c) -> Column:
    """A name in Unicode NFC, white space collapsed, trimmed and lower-cased."""
    return F.lower(collapse_spaces(nfc(_col(c))))


def _make_nfc_udf():
    # Spark has no built-in Unicode normaliser, so NFC runs in an Arrow-batched pandas
    # function; it is a per-value helper and keeps no state.
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def nfc(s: pd.Series) -> pd.Series:
        import unicodedata

        return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)

    return nfc


_nfc_udf_cache = []


def nfc(c) -> Column:
    """A string in Unicode normal form C."""
    if not _nfc_udf_cache:
        _nfc_udf_cache.append(_make_nfc_udf())
    return _nfc_udf_cache[0](_col(c))


def compared_name(c) -> Column:
    """A state name as compared across the reference tables.

    Footnote marks removed, white space collapsed, trimmed, upper-cased; empty gives NULL.
    """
    s = F.upper(collapse_spaces(strip_footnotes(_col(c))))
    return F.when(s != "", s)


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))
