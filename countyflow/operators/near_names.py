"""Joining names that differ by a few typing errors, without comparing all pairs.

Cut a target into one part more than there may be errors: at least one part then stands
unchanged in the name, moved by no more places than there are errors. Such parts are joined by
equality, and the edit distance of each pair found decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def part_of(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of part ``i`` of a text that is cut into nearly equal parts."""
    short, longer = F.floor(length / parts).cast("int"), (length % parts).cast("int")
    moved = F.greatest(F.lit(i - parts) + longer, F.lit(0))
    return short * i + moved, short + (F.lit(i) >= F.lit(parts) - longer).cast("int")


def join_near(names: DataFrame, targets: DataFrame, group: list[str], name: str = "name", target: str = "target", errors: int = 2) -> DataFrame:
    """Pairs of a name and a target of the same ``group`` that are at most ``errors`` inserted,
    deleted or replaced characters apart: ``group``, ``name``, ``target``, ``edits``.

    NULL equals NULL in ``group``. Each different pair comes once.
    """
    parts = errors + 1
    key = F.to_json(F.struct(*group)).alias("_group")
    piece = lambda length, i, text: F.struct(length.alias("length"), F.lit(i).alias("part"), text.alias("text"))

    def own_parts() -> list[Column]:
        length = F.length(target)
        cuts = [part_of(length, i, parts) for i in range(parts)]
        return [piece(length, i, F.substring(F.col(target), start + 1, size)) for i, (start, size) in enumerate(cuts)]

    def possible_parts() -> list[Column]:
        out = []
        for longer in range(-errors, errors + 1):
            length = F.length(name) + longer
            for i in range(parts):
                start, size = part_of(length, i, parts)
                for moved in range(-errors, errors + 1):
                    at = start + moved
                    inside = (length >= 0) & (at >= 0) & (at + size <= F.length(name))
                    out.append(F.when(inside | ((size == 0) & (length >= 0)), piece(length, i, F.substring(F.col(name), at + 1, size))))
        return out

    left = names.select(*group, name).distinct().select("*", key, F.explode(F.array_distinct(F.array(*possible_parts()))).alias("_part"))
    right = targets.select(*group, target).distinct().select(key, target, F.explode(F.array(*own_parts())).alias("_part"))
    found = left.where(F.col("_part").isNotNull()).join(right, ["_group", "_part"])
    edits = F.levenshtein(name, target, errors)
    return found.select(*group, name, target, edits.alias("edits")).where("edits >= 0").distinct()
