"""Texts rearranged so that a model learns to fill in their middle.

Each Arrow batch of texts becomes lists of characters. Flattened, every character has its
text and its ordinal there, and so its role: prefix, middle or suffix. The characters of a
role are filtered, gathered into lists again and joined to pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countyflow.llm.word_codes import steps, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def draw(key: Column, number: int) -> Column:
    """One of several repeatable 32-bit draws for a key: a group of eight hex digits of its hash."""
    return F.conv(F.substring(F.sha2(key, 256), 8 * number - 7, 8), 16, 10).cast("long")


def characters(texts: pa.StringArray) -> pa.ListArray:
    """The characters of each text, as a list that shares the text's memory."""
    raw, at = text_bytes(texts)
    begins = np.flatnonzero((raw & 0xC0) != 0x80)
    ends = pa.py_buffer(np.append(begins, len(raw)).astype(np.int32))
    values = pa.StringArray.from_buffers(len(begins), ends, pa.py_buffer(raw))
    return pa.ListArray.from_arrays(np.searchsorted(begins, at).astype(np.int32), values)


def pieces(texts: pa.StringArray, low: pa.Array, high: pa.Array) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, cut after ``low`` and ``high`` characters."""
    lists = characters(texts)
    units, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    ordinal = pc.subtract(pa.array(np.arange(len(units))), lists.offsets[:-1].take(text))
    role = pc.add(*(pc.greater_equal(ordinal, cut.take(text)).cast(pa.int8()) for cut in (low, high)))
    out = []
    for wanted in range(3):
        own = pc.equal(role, wanted)
        sizes = np.bincount(text.filter(own).to_numpy(), minlength=len(texts))
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        out.append(pc.binary_join(pa.ListArray.from_arrays(ends, units.filter(own)), ""))
    return out


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Whole texts cut at two random characters, with the middle moved to the end.

    Returns doc_id, n (characters), form, prefix_chars, middle_chars and output. Form ``psm``
    reads prefix, suffix, middle and ``spm`` suffix, prefix, middle, each after its marker. A
    text stays as it is (``plain``, no lengths) in ``plain_percent`` of cases, when it is empty
    or null, and when it holds a marker itself. Draws depend on ``seed`` and the id alone, so
    repeated rows give equal rows; a null id draws as the empty text does. Other columns are
    ignored; an empty table gives none.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    text = F.call_function("make_valid_utf8", F.coalesce(F.col(text_column), F.lit("")))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("n") == 0) | marked | (draw(F.col("key"), 3) % 100 >= 100 - plain_percent), "plain")
        .when(draw(F.col("key"), 4) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cuts = [draw(F.col("key"), i) % (F.col("n") + 1) for i in (1, 2)]
    drawn = (
        docs.select(F.col(id_column).alias("doc_id"), key.alias("key"), text.alias("text"))
        .withColumn("n", F.length("text").cast("long"))
        .select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("low"), F.greatest(*cuts).alias("high"))
    )
    schema = T.StructType(
        [
            drawn.schema["doc_id"],
            T.StructField("n", T.LongType()),
            T.StructField("form", T.StringType()),
            T.StructField("prefix_chars", T.LongType()),
            T.StructField("middle_chars", T.LongType()),
            T.StructField("output", T.StringType()),
        ]
    )

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end in steps(text_bytes(batch["text"])[1]):
                part = batch.slice(row, end - row)
                form, plain = part["form"], pc.equal(part["form"], "plain")
                texts = pc.if_else(plain, "", part["text"])
                prefix, middle, suffix = pieces(texts, part["low"], part["high"])
                psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
                spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
                output = pc.if_else(plain, part["text"], pc.if_else(pc.equal(form, "spm"), spm, psm))
                lengths = [pc.if_else(plain, None, x) for x in (part["low"], pc.subtract(part["high"], part["low"]))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["n"], form, *lengths, output], schema.names)

    return drawn.mapInArrow(rearrange, schema)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` has rearranged."""
    parts = F.split(F.substring(output, len(PREFIX) + 1, 2**31 - 1), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = F.when(form == "spm", F.array(parts[1], parts[2], parts[0])).otherwise(F.array(parts[0], parts[2], parts[1]))
    return F.when(form == "plain", output).otherwise(F.array_join(order, ""))
