"""Near-duplicate documents by a join of their word shingles in prefix trees.

1. Documents with equal shingle sets form a class; one of them stands for it.
2. Two sets with a Jaccard similarity of 0.8 share many of their least shingles. These go to
   the task that owns them, which tells which ones another class has too and how many. Sets
   that share too few of them can't have a partner and are done.
3. The others do the same with all their shingles, of which 80 % must be shared. The rarest
   shared ones tie those together that may be linked.
4. Each such cluster is joined in a prefix tree that compares the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyflow.llm.components import connected_components
from countyflow.llm.prefix_tree import LinkedSets
from countyflow.llm.staging import staged, with_ids
from countyflow.llm.word_codes import WordCoder, mix, shingles

LENGTH = 5
BLOCK = 4000
PACKET = 2_000_000


def shared_at_least(n):
    """Shingles that a set of ``n`` takes beyond the necessary ones when it looks for partners."""
    return np.maximum((4 * n + 4) // 5 // 8, 1)


def sets_of(column: pa.Array, coder: WordCoder) -> Iterator[np.ndarray]:
    """The distinct shingle codes of each text, ascending."""
    for words in coder.words(column):
        codes, at = shingles(words, LENGTH)
        for a, b in zip(at[:-1], at[1:], strict=True):
            own = np.sort(codes[a:b])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def elements_of(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint64)


def set_code(own: np.ndarray) -> np.int64:
    return mix(own).sum(dtype=np.uint64).astype(np.int64) if len(own) else np.int64(0)


def shared_shingles(sets: DataFrame, whole: bool) -> DataFrame:
    """For each class of sets, the shingles that it shares with another one: ``class``, ``n``
    (size of the set), ``shared`` (array of ``count`` and ``tie``, its code). With ``whole``, the column
    ``elements`` has the sets; else ``text`` has the texts, and only the least shingles count."""
    owners = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, seen = WordCoder(), set()
        codes, classes, sizes, waiting = [], [], [], 0

        def packets() -> Iterator[pa.RecordBatch]:
            code, lengths = np.concatenate(codes), [len(x) for x in codes]
            of = np.repeat(np.arange(len(codes), dtype=np.uint32), lengths)
            owner = code % np.uint64(owners)
            order = np.argsort(owner.astype(np.uint16 if owners < 1 << 16 else np.uint64), kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(owners + 1, dtype=np.uint64))
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if a < b:
                    own, (used, place) = order[a:b], np.unique(of[order[a:b]], return_inverse=True)
                    short = (code[own] >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5]
                    row = [i], [short.tobytes()], [np.diff(place, prepend=0).astype(np.uint8).tobytes()]
                    row += [np.array(classes, np.int64)[used].tobytes()], [np.array(sizes, np.int32)[used].tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), *[pa.array(x, pa.binary()) for x in row[1:]]], ["owner", "codes", "steps", "classes", "sizes"])

        for batch in batches:
            for own in map(elements_of, batch["elements"]) if whole else sets_of(batch["text"], coder):
                n, code = len(own), set_code(own)
                if n and code not in seen:
                    seen.add(code)
                    codes.append(own if whole else own[: n - (4 * n + 4) // 5 + int(shared_at_least(n))])
                    classes.append(code)
                    sizes.append(n)
                    waiting += len(codes[-1])
                if waiting >= PACKET:
                    yield from packets()
                    codes, classes, sizes, waiting, seen = [], [], [], 0, set()
        if waiting:
            yield from packets()

    def answer(table: pa.Table) -> pa.Table:
        parts: list[list[np.ndarray]] = [[], [], []]
        for codes, steps, classes, sizes in zip(*[table[c].to_pylist() for c in ("codes", "steps", "classes", "sizes")], strict=True):
            code = np.zeros((len(codes) // 5, 8), np.uint8)
            code[:, :5] = np.frombuffer(codes, np.uint8).reshape(-1, 5)
            place = np.cumsum(np.frombuffer(steps, np.uint8), dtype=np.int64)
            for out, x in zip(parts, (code.view(np.uint64)[:, 0], np.frombuffer(classes, np.int64)[place], np.frombuffer(sizes, np.int32)[place]), strict=True):
                out.append(x)
        code, of, size = map(np.concatenate, parts)
        order = np.lexsort([of, code])
        code, of, size = code[order], of[order], size[order]
        new = np.concatenate([[True], (code[1:] != code[:-1]) | (of[1:] != of[:-1])])
        code, of, size = code[new], of[new], size[new]
        _, place, count = np.unique(code, return_inverse=True, return_counts=True)
        count = count[place]
        code, of, size, count = (x[count > 1] for x in (code, of, size, count))
        tie = np.uint64(table["owner"][0].as_py()) << np.uint64(40) | code
        return pa.table({"class": of, "n": size, "count": count.astype(np.int32), "tie": tie.view(np.int64)})

    told = sets.mapInArrow(send, "owner int, codes binary, steps binary, classes binary, sizes binary").groupBy("owner").applyInArrow(
        answer, "class long, n int, count int, tie long"
    )
    return told.groupBy("class", "n").agg(F.collect_list(F.struct("count", "tie")).alias("shared"))


def join_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents that are linked by near-equal texts.

    Words are lower-cased for A-Z; a document's set holds its distinct five-word shingles, or
    its whole sequence if it has fewer words. Documents are linked when their sets have a
    Jaccard similarity of 0.8 or more. Returns doc_id, n_shingles, component_id (smallest id
    that can be reached by links, the own one included). Null and wordless texts have an empty
    set and no link. Every row gives one row; rows that repeat an id share its component.
    Ids are not null. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder()
        for batch in batches:
            rows = [(len(own), set_code(own), np.bitwise_xor.reduce(own).astype(np.int64) if len(own) else 0) for own in sets_of(batch["text"], coder)]
            n, code, check = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["id"], *map(pa.array, (n, code, check))], ["id", "n", "class", "check"])

    described = staged(texts.mapInArrow(describe, f"id {kind}, n long, class long, check long"), "shingle-sets")
    same = ["n", "class", "check"]
    firsts = staged(described.where("n > 0").groupBy(*same).agg(F.min("id").alias("first")), "set-classes")

    def needed(n: Column) -> Column:
        """Shared shingles that any partner of a set of ``n`` leaves among its least ones."""
        smallest = F.floor((n * 4 + 4) / 5)
        return F.greatest(F.floor(F.floor((smallest * 4 + 4) / 5) / 8), F.lit(1))

    hopeful = shared_shingles(texts.select("text"), whole=False).where(F.size("shared") >= needed(F.col("n"))).select("class")
    wanted = staged(firsts.join(hopeful, "class", "left_semi").select("first"), "hopeful-sets")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder()
        for batch in batches:
            own = list(sets_of(batch["text"], coder))
            columns = [batch["id"], pa.array([set_code(x) for x in own], pa.int64()), pa.array([x.tobytes() for x in own], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "class", "elements"])

    read = with_ids(texts, "id", wanted).join(wanted, F.col("id") == F.col("first")).select("id", "text")
    sets = staged(read.mapInArrow(read_sets, f"id {kind}, class long, elements binary").dropDuplicates(["id", "class"]), "sets")

    alike = F.floor((F.col("n") * 4 + 4) / 5).cast("int")
    rarest = F.slice(F.sort_array("shared"), 1, F.size("shared") - alike + 1)
    ties = staged(
        shared_shingles(sets.select("elements"), whole=True).where(F.size("shared") >= alike).select("class", F.explode(rarest["tie"]).alias("tie")),
        "shingle-ties",
    )
    heads = ties.groupBy("tie").agg(F.min("class").alias("head"), F.count("*").alias("members")).where("members > 1")
    clusters = connected_components(ties.join(heads, "tie").select(F.col("class").alias("a"), F.col("head").alias("b")))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    clustered = sets.join(clusters.join(sizes, "component"), F.col("class") == F.col("node")).select("id", "component", "blocks", "elements")
    # a cluster too large for one tree is cut into blocks, and each pair of blocks meets in a tree
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pair = lambda other: F.struct(F.least(other, F.col("block")).alias("low"), F.greatest(other, F.col("block")).alias("high"))
    dealt = clustered.withColumn("block", block).withColumn("pair", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair)))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def join_sets(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("low", "ascending"), ("high", "ascending")])
        keys = list(zip(*[table[c].to_pylist() for c in ("component", "low", "high")], strict=True))
        ids, elements, linked = table["id"].to_pylist(), table["elements"], []
        start = 0
        for end in range(1, len(keys) + 1):
            if end == len(keys) or keys[end] != keys[start]:
                tree = LinkedSets()
                for i in range(start, end):
                    tree.add(np.frombuffer(elements[i].as_py(), np.uint64))
                linked += [(ids[start + i], ids[start + tree.find(i)]) for i in range(end - start)]
                start = end
        a, b = zip(*linked, strict=True)
        return pa.table({"a": pa.array(a, table.schema.field("id").type), "b": pa.array(b, table.schema.field("id").type)})

    links = (
        dealt.select("id", "component", "pair.*", "elements")
        .withColumn("task", F.pmod(F.xxhash64("component", "low", "high"), F.lit(tasks)))
        .groupBy("task")
        .applyInArrow(lambda table: join_sets(table.drop_columns(["task"])), f"a {kind}, b {kind}")
    )
    joined = connected_components(links)
    groups = firsts.join(joined, F.col("first") == F.col("node"), "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return described.join(groups, same, "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
