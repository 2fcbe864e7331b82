"""Repeated runs of lines, found by winnowing and removed after their first occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyflow.llm.source_mix import WORD
from countyflow.llm.staging import join_counted, staged, with_ids

# Places of one stretch that a task compares with its first.
STRETCH_PLACES = 2_000


def line_runs(docs: DataFrame, id_column: str, text_column: str, least_words: int) -> DataFrame:
    """The lines that repeat an earlier run: id, first line, last line (from 0), words.

    A stretch is the fewest lines from some line on, or up to some line, that hold
    ``least_words`` words. Its line of least hash is its fingerprint. Only stretches whose
    fingerprint stands in two places are compared as a whole, and a run is made of stretches
    that each stand, line by line, in one earlier place.
    """
    lines = docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(text_column, "\n")).alias("line", "text"))
    trimmed = F.regexp_replace("text", r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    # two hashes with different seeds, so that even trillions of lines don't clash by chance
    codes = [F.xxhash64(trimmed).alias("code"), F.xxhash64(F.lit(1), trimmed).alias("check")]
    # equal rows are one text
    coded = lines.select("id", "line", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), *codes).where("words > 0").repartition("id").distinct()
    placed = coded.withColumn("after", F.sum("words").over(Window.partitionBy("id").orderBy("line"))).withColumn("from", F.col("after") - F.col("words"))
    line = F.struct("line", "code", "check", "from", "after")
    onward = Window.partitionBy("id").orderBy("from").rangeBetween(0, least_words - 1)
    back = Window.partitionBy("id").orderBy("after").rangeBetween(1 - least_words, 0)
    both = placed.withColumn("onward", F.collect_list(line).over(onward)).withColumn("back", F.collect_list(line).over(back))
    held = lambda s, to: F.element_at(s, to)["after"] - s[0]["from"]
    # a stretch back that is long enough without its last line isn't among those onward
    more = F.when(F.size("back") > 1, held(F.col("back"), -2) >= least_words)
    found = both.select("id", F.explode(F.array(F.col("onward"), F.when(more, F.col("back")))).alias("lines")).where(held(F.col("lines"), -1) >= least_words)
    least = F.array_min(F.transform("lines", lambda x: F.struct(x["code"], x["line"])))
    stretches = staged(
        found.select(
            "id",
            F.col("lines")[0]["line"].alias("first"),
            F.element_at("lines", -1)["line"].alias("last"),
            F.col("lines")[0]["from"].alias("from"),
            F.element_at("lines", -1)["after"].alias("after"),
            F.struct(F.xxhash64(F.col("lines.code")).alias("code"), F.xxhash64(F.lit(1), F.col("lines.check")).alias("check")).alias("code"),
            least.alias("print"),
        ).select("id", "first", "last", "from", "after", "code", F.col("print.code").alias("print"), F.col("print.line").alias("print_line")),
        "line-stretches",
    )

    print_at, position = F.struct("id", "print_line"), F.struct("id", "first")
    shared = stretches.groupBy("print").agg(F.min(print_at).alias("least"), F.max(print_at).alias("most")).where("least < most").select("print")
    likely = with_ids(stretches, "print", shared)
    earliest = likely.groupBy("code").agg(F.min(position).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    repeated = join_counted(likely, earliest, "code", ["id", "first"], STRETCH_PLACES).where(position > F.col("earliest"))
    in_text = Window.partitionBy("id").orderBy("first", "last")
    gap = F.col("first") > F.coalesce(F.max("last").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    numbered = repeated.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(in_text))
    return (
        numbered.groupBy("id", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), (F.max("after") - F.min("from")).alias("words"))
        .select("id", "first", "last", "words")
    )


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 50) -> DataFrame:
    """Documents without the runs of lines that an earlier document, or the same one, has.

    A run counts from ``least_words`` words on, all in one earlier place; lines are equal when they are after trimming
    ASCII white space, and blank lines don't break a run. Earlier means a smaller id, then a
    smaller line, so each text stays once. Returns all columns of ``docs`` with the shortened
    text, and removed_lines and removed_words. A text that repeats as a whole becomes empty.
    Null texts stay null. Ids are not null. Equal rows are cut alike; different texts that
    share an id are read as one and lose the same line numbers.
    """
    runs = line_runs(docs, id_column, text_column, least_words)
    cuts = runs.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cuts"),
        F.sum(F.col("last") - F.col("first") + 1).alias("removed_lines"),
        F.sum("words").alias("removed_words"),
    )
    lines = F.split("text", "\n")
    bounds = F.concat(F.array(F.lit(-1)), F.transform("cuts", lambda c: c["last"]))
    ends = F.concat(F.transform("cuts", lambda c: c["first"]), F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(bounds, ends, lambda a, b: F.slice(lines, a + 2, b - a - 1)))
    counts = ["removed_lines", "removed_words"]
    whole = docs.drop(*counts).select(F.struct("*").alias("row"), F.col(text_column).alias("text"), F.col(id_column).alias("of"))
    joined = whole.join(cuts, F.col("of") == F.col("id"), "left")
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn("row", F.col("row").withField(text_column, text)).select("row.*", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
