"""Finding where two copies of a collection differ without comparing all their rows.

Each copy is summed up in a tree of digests: rows make the digest of their group, and groups the
digests of ever wider ranges of hashed group names, 16 at a time. Only below ranges that
differ are the next digests, and at last the rows, compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from ..tables import bounded_broadcast


def digest_levels(rows: DataFrame, group: str, key: str, depth: int) -> list[DataFrame]:
    """Tables of ``range`` and ``digest``, from the one range of all rows to ranges named by
    ``depth`` hex digits of the hashed group."""
    others = sorted(c for c in rows.columns if c not in (group, key))
    row = F.sha2(F.to_json(F.struct(key, *others), {"ignoreNullFields": "false"}), 256)
    combined = lambda digests: F.sha2(F.array_join(F.array_sort(F.collect_list(digests)), ""), 256).alias("digest")
    groups = rows.groupBy(group).agg(combined(row)).select(F.md5(group).alias("name"), F.sha2(F.concat(group, F.lit(" "), "digest"), 256).alias("digest"))
    levels = [groups.groupBy(F.substring("name", 1, depth).alias("range")).agg(combined(F.col("digest"))).checkpoint()]
    for digits in reversed(range(depth)):
        levels.insert(0, levels[0].groupBy(F.substring("range", 1, digits).alias("range")).agg(combined(F.col("digest"))).checkpoint())
    return levels


def differing_ranges(first: list[DataFrame], second: list[DataFrame]) -> DataFrame | None:
    """The narrowest ranges in which two trees of digests differ, or None if they are equal."""
    found = None
    for digits, (a, b) in enumerate(zip(first, second, strict=True)):
        if found is not None:
            above = bounded_broadcast(found.withColumnRenamed("range", "_above"))
            a, b = (level.join(above, F.substring("range", 1, digits - 1) == F.col("_above"), "left_semi") for level in (a, b))
        both = a.join(b.withColumnRenamed("digest", "_other"), "range", "full_outer")
        found = both.where(~F.col("digest").eqNullSafe(F.col("_other"))).select("range").checkpoint()
        if found.isEmpty():
            return None
    return found


def differences(copy: DataFrame, current: DataFrame, group: str, key: str, depth: int = 3) -> DataFrame:
    """Rows in which ``copy`` differs from ``current``: ``group``, ``key``, ``difference`` (added,
    removed or changed) and, for changed rows, the ``fields`` that differ.

    Both tables have the same columns, and one row for each ``group`` and ``key``. NULL equals
    NULL. ``depth`` sets how many ranges there are at most (16 to its power); one should hold no
    more than some thousand groups.
    """
    shared_dir(copy.sparkSession)
    ranges = differing_ranges(*(digest_levels(rows, group, key, depth) for rows in (copy, current)))
    if ranges is None:
        opened = [rows.limit(0) for rows in (copy, current)]
    else:
        ranges = bounded_broadcast(ranges)
        opened = [rows.join(ranges, F.substring(F.md5(group), 1, depth) == F.col("range"), "left_semi") for rows in (copy, current)]
    fields = sorted(c for c in copy.columns if c not in (group, key))
    old, new = (rows.select(group, key, F.struct(*fields).alias(name)) for rows, name in zip(opened, ("_old", "_new"), strict=True))
    changed = F.array_compact(F.array(*[F.when(~F.col("_old")[f].eqNullSafe(F.col("_new")[f]), F.lit(f)) for f in fields]))
    kind = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(F.size(changed) > 0, "changed")
    found = old.join(new, [group, key], "full_outer").select(group, key, kind.alias("difference"), changed.alias("fields"))
    return found.where(F.col("difference").isNotNull()).withColumn("fields", F.when(F.col("difference") == "changed", F.col("fields")))
