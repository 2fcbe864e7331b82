"""The plain-text state code listing: its state section and code-name lines.

Each body is split into an array of lines and the section is cut with array functions
inside the row, so no shuffle or window is needed however many listings there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import presets


def split_lines(text) -> Column:
    """Lines split at \\n, \\r\\n or \\r; a final line break starts no extra line."""
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(t, r"\r\n|\r|\n", -1)
    ends = t.rlike(r"(\r|\n)$") | (t == "")
    return F.when(ends, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def text_section(
    payloads: DataFrame,
    text_col: str = "body_text",
    start: str = presets.STATE_SECTION_START,
    end: str = presets.COUNTY_SECTION_START,
    keep: tuple[str, ...] = ("fetch_id",),
) -> DataFrame:
    """The lines between the start marker and the end marker of every text.

    A line holding the start marker is skipped (also when repeated); otherwise the
    first line holding the end marker stops the scan, even before any start. No start
    gives no rows; no end reads to the last line. Columns: ``keep``, line_no, line.
    """
    lines = split_lines(text_col)
    tagged = F.transform(
        lines,
        lambda l, i: F.struct(
            (i + 1).cast("int").alias("line_no"),
            l.alias("line"),
            F.contains(l, F.lit(start)).alias("is_start"),
            (~F.contains(l, F.lit(start)) & F.contains(l, F.lit(end))).alias("is_end"),
        ),
    )
    with_bounds = payloads.select(*keep, tagged.alias("_t")).select(
        *keep,
        "_t",
        F.array_position(F.col("_t.is_start"), True).alias("_first_start"),
        F.array_position(F.col("_t.is_end"), True).alias("_first_end"),
    )
    kept = F.filter(
        F.col("_t"),
        lambda x: (F.col("_first_start") > 0)
        & (x.line_no > F.col("_first_start"))
        & ((F.col("_first_end") == 0) | (x.line_no < F.col("_first_end")))
        & ~x.is_start,
    )
    return with_bounds.select(*keep, F.inline(kept)).select(*keep, "line_no", "line")


def split_code_name(lines: DataFrame, line_col: str = "line", code_pattern: str | None = None) -> DataFrame:
    """First token as ``fips_code``, the rest joined by single spaces as ``state_name``.

    Tokens are runs of non-white-space, Unicode white space (tabs, no-break spaces)
    separating them. Lines with fewer than two tokens are dropped; with
    ``code_pattern``, lines whose code does not match it are dropped too.
    """
    tokens = F.regexp_extract_all(F.col(line_col), F.lit(r"(?U)\S+"), 0)
    out = lines.withColumn("_tok", tokens).where(F.size("_tok") >= 2)
    out = out.withColumn("fips_code", F.col("_tok")[0]).withColumn(
        "state_name", F.array_join(F.slice("_tok", 2, F.size("_tok") - 1), " ")
    )
    if code_pattern is not None:
        out = out.where(F.col("fips_code").rlike(code_pattern))
    return out.drop("_tok", line_col)
