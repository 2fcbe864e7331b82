"""A hash tree over the rows of a dataset, with a proof for every row.

Rows of one group, in order of id, are the leaves of the group's tree; the groups' roots are
the leaves of the tree above them. Only every third level is stored. To extract proofs, the
levels between are computed again from the stored nodes below, a subtree of up to 512 nodes at
a time: each node's siblings go into the proofs below it, then the level is dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyflow.llm.staging import staged

FANOUT = 8
STORED_EVERY = 3
SUBTREE = FANOUT**STORED_EVERY
PATH_TYPE = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """The SHA-256 digest, in hex, of the parts joined. Null reads ``-``, any other value its
    length in bytes, a colon and itself."""
    texts = [part.cast("string") for part in parts]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def parents(nodes: Column) -> Column:
    """The nodes one level above an aligned run of nodes."""
    last = F.floor((F.size(nodes) - 1) / FANOUT).cast("int")
    return F.transform(
        F.sequence(F.lit(0), last), lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT)), ""), 256)
    )


def raised(nodes: Column, levels: Column, most: int) -> Column:
    """The nodes ``levels`` levels above an aligned run of nodes, at most ``most``."""
    step = lambda level: lambda own: F.when(levels > level, parents(own)).otherwise(own)
    for level in range(most):
        nodes = once(nodes, step(level))
    return nodes


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""), 256)


def placed(leaves: DataFrame) -> DataFrame:
    """Leaves (``tree``, ``id``, ``node``, ``extra``) with their place in the tree and its height.

    Rows are sorted over all tasks. Each task numbers its own rows; where they begin in a tree
    follows from the number of the tree's rows in earlier tasks.
    """
    order = ["tree", "id", "node"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = staged(rows.withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)), "leaves")
    tree = Window.partitionBy("tree")
    counts = rows.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    starts = counts.select(
        "tree",
        "task",
        (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("leaves"),
    )
    height = F.size(F.filter(F.sequence(F.lit(0), F.lit(20)), lambda k: F.col("leaves") > F.pow(F.lit(FANOUT), k)))
    found = rows.join(starts, ["tree", "task"])
    return found.select("tree", (F.col("at") + F.col("shift")).alias("place"), height.alias("height"), "node", "id", "extra")


def subtrees(level: DataFrame, *columns: str) -> DataFrame:
    """The nodes of a stored level, gathered below the node of the next stored one."""
    items = F.array_sort(F.collect_list(F.struct("place", "node", *columns)))
    return level.groupBy("tree", "height", F.floor(F.col("place") / SUBTREE).alias("place")).agg(items.alias("items"))


def proofs(leaves: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each leaf with its ``path`` up to the root of all.

    ``above`` takes the roots of the trees (``tree``, ``node``) and adds what every leaf of the
    tree gets: ``subroot``, ``root`` and the ``path`` from the tree's root on.
    """
    levels = [staged(placed(leaves), "level-0")]
    highest = levels[0].agg(F.max("height")).first()[0] or 0
    for done in range(0, highest, STORED_EVERY):
        top = raised(F.col("items.node"), F.col("height") - done, STORED_EVERY)[0]
        levels.append(staged(subtrees(levels[-1]).select("tree", "place", "height", top.alias("node")), f"level-{done + STORED_EVERY}"))
    paths = above(levels[-1].select("tree", "node")).withColumn("place", F.lit(0).cast("long"))
    for k in reversed(range(len(levels) - 1)):
        carried = ["id", "extra"] if k == 0 else []
        rows = subtrees(levels[k], *carried).join(paths, ["tree", "place"])
        for level in reversed(range(STORED_EVERY)):
            rows = descended(rows, F.col("height") - k * STORED_EVERY, level)
        item = F.col("items")[0]
        paths = rows.select("tree", item.place.alias("place"), *[item[c].alias(c) for c in ("node", *carried)], "subroot", "root", "path")
        if k:
            paths = staged(paths.drop("node"), f"paths-{k * STORED_EVERY}")
    return paths if len(levels) > 1 else levels[0].join(paths.drop("place"), "tree")


def descended(rows: DataFrame, height: Column, level: int) -> DataFrame:
    """Subtrees split into those below their nodes of ``level`` (0: the stored nodes), with the
    siblings there put before the path. A subtree that isn't higher than that stays whole."""
    below = FANOUT**level
    tops = raised(F.col("items.node"), F.lit(level), level)
    step = lambda i: F.struct(
        F.array_join(F.slice("tops", F.lit(1), i), "").alias("before"),
        F.array_join(F.slice("tops", i + 2, F.lit(FANOUT)), "").alias("after"),
    )
    part = lambda i: F.struct(
        F.slice("items", i * below + 1, F.lit(below)).alias("items"), F.concat(F.array(step(i)), F.col("path")).alias("path")
    )
    parts = F.when(height > level, F.transform(F.sequence(F.lit(0), F.size("tops") - 1), part)).otherwise(F.array(F.struct("items", "path")))
    return rows.withColumn("tops", tops).select("tree", "height", "subroot", "root", F.explode(parts).alias("part")).select(
        "tree", "height", "subroot", "root", "part.*"
    )


def row_proofs(rows: DataFrame, leaf: Column, group: str, id_column: str = "doc_id", **extra: Column) -> DataFrame:
    """A proof for each row that it belongs to the dataset.

    ``leaf`` is the row's digest and ``group`` the column whose values have trees of their own,
    in ascending order, null first. Returns doc_id, leaf, subroot (the group's root), root (that
    of the whole dataset), path (before and after: the siblings' digests on each level) and the
    columns ``extra``, computed from the row. ``folded_root`` checks a path. Repeated rows are
    leaves of their own; rows of equal id stand in order of their digest, null ids first. Other
    columns are ignored, and an empty table gives no rows.
    """
    kept = F.struct(*[value.alias(name) for name, value in extra.items()]) if extra else F.lit(True)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(id_column).alias("id"), leaf.alias("node"), kept.alias("extra"))

    def whole(top: DataFrame) -> DataFrame:
        return top.select(F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"), F.array().cast(PATH_TYPE).alias("path"), "tree")

    def across_groups(roots: DataFrame) -> DataFrame:
        found = proofs(roots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "node", F.lit(True).alias("extra")), whole)
        return staged(found.select(F.col("id").alias("tree"), F.col("node").alias("subroot"), "root", "path"), "group-roots")

    found = proofs(leaves, across_groups)
    return found.select(
        F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", "path", *[F.col("extra")[name].alias(name) for name in extra]
    )
