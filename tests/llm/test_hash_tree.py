import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from countyflow.llm.hash_tree import digest, folded_root, row_proofs
from countyflow.llm.queries import document_manifest
from countyflow.tables import read_table


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of a list of nodes, and each node's siblings from the bottom up."""
    siblings, spot = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(spot):
            run = at - at % 8
            siblings[i] += nodes[run:at] + nodes[at + 1 : run + 8]
            spot[i] = at // 8
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def manifest(rows):
    """(id, leaf, subroot, root, siblings) of rows (id, group, leaf), by lists."""
    groups = {}
    for i, group, node in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0], r[2])):
        groups.setdefault(group, []).append((i, node))
    trees = {group: tree([node for _, node in own]) for group, own in groups.items()}
    root, above = tree([subroot for subroot, _ in trees.values()])
    return [
        (i, node, trees[group][0], root, siblings + upper)
        for (group, own), upper in zip(groups.items(), above, strict=True)
        for (i, node), siblings in zip(own, trees[group][1], strict=True)
    ]


def listed(path):
    """The digests in a path, of 64 digits each."""
    text = "".join(step.before + step.after for step in path)
    return [text[i : i + 64] for i in range(0, len(text), 64)]


@pytest.mark.parametrize("sizes", [{"one": 1}, {"a": 1, None: 2, "é": 8}, {"a": 9, "b": 64, "c": 65}, {"big": 4_700, "": 512, "z": 513} | {f"g{i}": 1 + i % 3 for i in range(70)}])
def test_proofs(spark, sizes):
    rows = [(n * 7 % 5_003, group, leaf(n * 7 % 5_003, group)) for group, size in sizes.items() for n in range(size)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, root string").repartition(5)
    got = row_proofs(df, F.col("root"), "lang").withColumn("folded", folded_root(F.col("leaf"), F.col("path"))).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, listed(r.path)) for r in got) == sorted(manifest(rows))


def test_proofs_of_odd_rows(spark, odd_documents, no_documents):
    own = digest(F.col("doc_id"), F.col("text"))
    rows = [(r.doc_id, r.lang, leaf(r.doc_id, r.text)) for r in odd_documents.collect()]
    got = row_proofs(odd_documents, own, "lang", size=F.length("text")).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, listed(r.path)) for r in got) == sorted(manifest(rows))
    assert sorted(r["size"] or 0 for r in got) == sorted(len(r.text or "") for r in odd_documents.collect())
    assert row_proofs(no_documents, own, "lang").count() == 0
    nameless = spark.createDataFrame([(None, None, None), (None, None, None), (1, "a", "b")], "doc_id long, lang string, text string")
    assert row_proofs(nameless, own, "lang").where(folded_root(F.col("leaf"), F.col("path")) == F.col("root")).count() == 3


def test_document_manifest(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents").collect()
    made = {r[0]: r for r in manifest([(d.doc_id, d.lang, leaf(d.doc_id, d.source, d.lang, d.n_chars, d.text)) for d in docs])}
    texts = {d.doc_id: d.text or "" for d in docs}
    got = document_manifest(spark, tiny_dir).collect()
    assert len(got) == len(docs)
    for r in got:
        _, own, subroot, root, siblings = made[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (own, subroot, root, sha("".join(siblings)))
        changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in texts[r.doc_id])
        assert r.verified == (not changed) == (r.folded_root == root)
