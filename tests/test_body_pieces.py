import random
from collections import defaultdict

import pyarrow as pa

from countyflow.plans.landing import payload_chunk_savings
from countyflow.sources.body_pieces import STEP_BYTES, cut_bodies, cut_body, rebuilt_bodies, space_saved, store_bodies
from countyflow.sources.payloads import accepted


def plain_cut(body):
    pieces, start = [], 0
    for end in range(1, len(body) + 1):
        if end >= 32 and int.from_bytes(body[end - 32 : end], "big") % 251 == 0:
            pieces.append(body[start:end])
            start = end
    return pieces + [body[start:]] * (start < len(body))


def test_cuts():
    rng = random.Random(1)
    for n in (0, 1, 31, 32, 33, 3000):
        body = rng.randbytes(n)
        assert cut_body(body) == plain_cut(body)
    assert cut_body(bytes(40)) == [bytes(32)] + [b"\0"] * 8


def test_an_edit_changes_few_pieces():
    body = random.Random(2).randbytes(50_000)
    edited = body[:20_000] + b"new" + body[20_000:]
    assert len(set(cut_body(edited)) - set(cut_body(body))) <= 3


def test_large_batches_are_handed_on_in_steps():
    rng = random.Random(3)
    bodies = [rng.randbytes(n) for n in (0, 3_000_000, 2_000_000, 10, 1_500_000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array(bodies)], ["fetch_id", "body"])
    cut = list(cut_bodies(iter([batch, batch.slice(0, 0)])))
    assert [b["fetch_id"].to_pylist() for b in cut] == [[0, 1, 2], [3, 4]]
    assert all(b.nbytes < 2 * STEP_BYTES for b in cut)
    assert [pieces for b in cut for pieces in b["pieces"].to_pylist()] == [cut_body(body) for body in bodies]


def test_space_saved(spark, data_dir, tmp_path):
    log = spark.read.parquet(f"{data_dir}/fetch_log.parquet")
    bodies = {r.fetch_id: (r.url, bytes(r.body)) for r in accepted(log).collect()}
    lists = defaultdict(list)
    for url, body in bodies.values():
        lists[url].append(plain_cut(body))
    want = {
        (url, len(own), sum(len(p) for b in own for p in b), sum(map(len, own)), len(kept), sum(map(len, kept)))
        for url, own in lists.items()
        for kept in [{p for b in own for p in b}]
    }
    assert {tuple(r) for r in payload_chunk_savings(spark, data_dir).collect()} == want

    # landed in two parts, the second one twice
    root = str(tmp_path / "pieces")
    store_bodies(log.where("fetch_id % 2 = 0"), root)
    store_bodies(log, root)
    store_bodies(log, root)
    assert {tuple(r) for r in space_saved(spark, root).collect()} == want
    assert {r.fetch_id: (r.url, bytes(r.body)) for r in rebuilt_bodies(spark, root).collect()} == bodies
