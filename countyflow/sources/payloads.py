"""Landed HTTP payloads: acceptance and decoding of raw bodies."""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATIN1_NAMES = ("iso-8859-1", "iso8859-1", "iso_8859-1", "latin-1", "latin1", "l1", "cp819")
WINDOWS_NAMES = ("windows-1252", "cp1252", "cp-1252", "x-cp1252")
UTF8_NAMES = ("utf-8", "utf8")

# Where Windows-1252 differs from Latin-1: bytes 80 to 9F, five of them without a character.
LATIN1_CONTROLS = bytes(range(0x80, 0xA0)).decode("latin-1")
WINDOWS_SIGNS = bytes(range(0x80, 0xA0)).decode("cp1252", "replace")


def charset_of(content_type) -> Column:
    """The lower-cased ``charset=`` value of a Content-Type header, or NULL."""
    ct = F.col(content_type) if isinstance(content_type, str) else content_type
    cs = F.lower(F.regexp_extract(ct, r'(?i)charset\s*=\s*"?([^;"\s]+)', 1))
    return F.when(cs != "", cs)


def utf8_text(body="body") -> Column:
    """The body as UTF-8, with invalid sequences replaced by U+FFFD."""
    b = F.col(body) if isinstance(body, str) else body
    return F.call_function("make_valid_utf8", b.cast("string"))


def knows_charset(name: str | None) -> bool:
    try:
        return name is not None and codecs.lookup(name)._is_text_encoding
    except (LookupError, ValueError):
        return False


def _make_other_text():
    # Spark decodes few charsets, and fails on bytes that they lack. Only bodies that declare
    # another one are sent to this function.
    @F.pandas_udf("text string, bad boolean")
    def other_text(body: pd.Series, charset: pd.Series) -> pd.DataFrame:
        def decode(raw: bytes | None, name: str | None) -> tuple[str | None, bool | None]:
            if raw is None:
                return None, None
            name = name if knows_charset(name) else "utf-8"
            try:
                return bytes(raw).decode(name), False
            except UnicodeError:
                return bytes(raw).decode(name, "replace"), True

        return pd.DataFrame([decode(*pair) for pair in zip(body, charset)], columns=["text", "bad"], dtype=object)

    return other_text


def decoded_text(body="body", content_type="content_type") -> tuple[Column, Column]:
    """(text, bad_bytes): the body decoded by its declared charset, UTF-8 by default.

    A charset that no decoder knows reads as UTF-8; ``unknown_charsets`` lists such names.
    Invalid bytes become U+FFFD instead of failing the task.
    """
    b = F.col(body) if isinstance(body, str) else body
    charset = charset_of(content_type)
    latin = F.decode(b, "ISO-8859-1")
    windows = F.translate(latin, LATIN1_CONTROLS, WINDOWS_SIGNS)
    is_latin, is_windows = (F.coalesce(charset.isin(*names), F.lit(False)) for names in (LATIN1_NAMES, WINDOWS_NAMES))
    is_other = charset.isNotNull() & ~charset.isin(*LATIN1_NAMES, *WINDOWS_NAMES, *UTF8_NAMES)
    other = _make_other_text()(F.when(is_other, b), F.when(is_other, charset))
    text = F.when(is_latin, latin).when(is_windows, windows).when(is_other, other["text"]).otherwise(utf8_text(b))
    bad = (
        F.when(is_latin, F.lit(False))
        .when(is_windows, F.contains(windows, F.lit("\ufffd")))
        .when(is_other, other["bad"])
        .otherwise(~F.call_function("is_valid_utf8", b.cast("string")))
    )
    return text, bad


def unknown_charsets(fetch_log: DataFrame) -> DataFrame:
    """Declared charsets that no decoder knows, with the number of accepted fetches of each."""
    known = F.pandas_udf(lambda names: names.map(knows_charset), "boolean")
    counts = accepted(fetch_log).groupBy(charset_of("content_type").alias("charset")).agg(F.countDistinct("fetch_id").alias("fetches"))
    return counts.where(F.col("charset").isNotNull() & ~known("charset"))


def accepted(fetch_log: DataFrame, source: str | None = None) -> DataFrame:
    """Fetches with status 200 and a body, optionally of one source."""
    cond = (F.col("status") == 200) & F.col("body").isNotNull()
    if source is not None:
        cond = cond & (F.col("source") == source)
    return fetch_log.where(cond)


def scan_payloads(fetch_log: DataFrame) -> DataFrame:
    """Accepted payloads as text: fetch_id, source, url, fetched_at, body_text, bad_bytes."""
    text, bad = decoded_text()
    return accepted(fetch_log).select(
        "fetch_id", "source", "url", "fetched_at", text.alias("body_text"), bad.alias("bad_bytes")
    )


def latest_fetch_ids(candidates: DataFrame) -> DataFrame:
    """One row per url with the fetch_id of its latest (fetched_at, fetch_id) candidate."""
    return candidates.groupBy("url").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")
    )


def one_copy(df: DataFrame, key: str = "fetch_id") -> DataFrame:
    """Fetches landed twice are identical rows; keep one per fetch id."""
    return df.dropDuplicates([key])
