"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "~end~"
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# A character that stands in front of numbers kept as text.
NUMBER_MARK = "\x01"
# The next number of a JSON text that is no part of a string, and all that lies before it.
NEXT_NUMBER = (
    r'\G([^"0-9\-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9\-]*+)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?[0-9]++)?+)(?=[\s,\]}]|\z)"
)
MARKED_NUMBER = r'"\\u0001([^"]*)"'


def with_json(df: DataFrame, text: Column, name: str = "_v", numbers_as_written: bool = False) -> DataFrame:
    """Adds column ``name``: the text as VARIANT if it is one JSON value and nothing else, else NULL.

    The last of repeated keys counts, which the session is told to allow. With
    ``numbers_as_written``, numbers become strings that ``text_field`` reads as they were
    written. Each text is parsed once, however often the column is used.
    """
    df.sparkSession.conf.set(REPEATED_KEYS, "true")
    if numbers_as_written:
        text = F.regexp_replace(text, NEXT_NUMBER, r'$1"\\u0001$2"')
    # Spark's parser stops after the first value. Inside an array, with a mark behind it, any
    # text that follows the value breaks the array or moves the mark.
    both = F.call_function("try_parse_json", F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    get = lambda v, place, kind: F.call_function("try_variant_get", v, F.lit(f"$[{place}]"), F.lit(kind))
    only = lambda v: F.when((get(v, 1, "string") == END) & get(v, 2, "variant").isNull(), get(v, 0, "variant"))
    # the optimizer copies an expression to each place that uses it, but never out of a generator
    return df.select("*", F.inline(F.transform(F.array(both), lambda v: F.struct(only(v).alias(name)))))


def text_field(v: Column, path: str) -> Column:
    """A part of a JSON value as text: strings as they are, others as JSON text, null as NULL."""
    text = F.call_function("try_variant_get", v, F.lit(path), F.lit("string"))
    nested = F.when(F.contains(text, F.lit(r"\u0001")), F.regexp_replace(text, MARKED_NUMBER, "$1")).otherwise(text)
    return F.when(text.startswith(NUMBER_MARK), F.substring(text, 2, 1 << 30)).otherwise(nested)
