"""Message jobs checked against plain-Python decoding of the same log."""

import json
import os
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq
from countyflow.streaming import jobs as streams

FIELDS = ["fips_county", "county_name", "cases_asd", "pop", "prevalence_asd", "prevalence_asd_ci", "map_category"]


def _unique(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "county_messages.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _decode(value):
    if value is None:
        return None, "null_value"
    if len(value) == 0:
        return None, "empty"
    try:
        obj = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return None, "malformed"
    if not isinstance(obj, dict):
        return None, "not_object"
    return obj, None


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.isascii() and v.isdigit():
        return int(v)
    return None


def _fields(obj):
    num = obj.get("prevalence_asd")
    return (
        _int(obj.get("fips_county")),
        obj.get("county_name") if isinstance(obj.get("county_name"), str) else None,
        _int(obj.get("cases_asd")),
        _int(obj.get("pop")),
        float(num) if isinstance(num, (int, float)) and not isinstance(num, bool) else None,
        obj.get("prevalence_asd_ci") if isinstance(obj.get("prevalence_asd_ci"), str) else None,
        obj.get("map_category") if isinstance(obj.get("map_category"), str) else None,
    )


def _accepted(data_dir):
    out = []
    for r in _unique(data_dir):
        obj, reason = _decode(r["value"])
        if reason is None:
            out.append((r, _fields(obj)))
    return out


def _round(x, places):
    return float(Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN))


def test_rounding_ties_follow_exact_binary_value(spark):
    from countyflow.functions.measures import prevalence, prevalence_category, prevalence_label

    rows = [(0, 1000), (1, 1000000), (9999, 999901), (10, 1000), (49, 1000), (50, 1000), (150, 1000), (250, 1000),
            (350, 1000), (1000, 1000), (5, 0)]
    df = spark.createDataFrame(rows, "cases long, pop long").select(prevalence("cases", "pop").alias("p"))
    out = df.select("p", prevalence_label("p").alias("l"), prevalence_category("p").alias("c")).collect()
    assert [tuple(r) for r in out] == [
        (0.0, "0.0 (-)", "<1%"), (0.000001, "0.0 (-)", "<1%"), (0.01, "0.0 (-)", "1-5%"), (0.01, "0.0 (-)", "1-5%"),
        (0.049, "0.0 (-)", "1-5%"), (0.05, "0.1 (-)", ">5%"), (0.15, "0.1 (-)", ">5%"), (0.25, "0.2 (-)", ">5%"),
        (0.35, "0.3 (-)", ">5%"), (1.0, "1.0 (-)", ">5%"), (None, None, None)]


def test_ingest_stream_lands_accepted_rows_once(spark, data_dir, tmp_path):
    want = Counter((r["offset"], *f) for r, f in _accepted(data_dir))
    out = str(tmp_path / "land")
    got = streams.ingest_stream(spark, data_dir, out)
    assert Counter((r.offset, *[r[c] for c in FIELDS]) for r in got.collect()) == want
    # a restart with no new input adds nothing
    again = streams.ingest_stream(spark, data_dir, out)
    assert again.count() == sum(want.values())
    rejects = streams.read_landed(spark, out, "county_rejects")
    assert rejects.count() == len(_unique(data_dir)) - sum(want.values())


def test_stream_restart_resumes_without_loss_or_repeats(spark, tmp_path, tiny_dir):
    src = tmp_path / "log"
    src.mkdir()
    log = spark.read.parquet(os.path.join(tiny_dir, "county_messages.parquet"))
    # offsets rise with time, so the second part arrives later, as in a live log
    first, second = log.where("offset < 500"), log.where("offset >= 500")
    first.write.parquet(str(src / "part1"))
    out = str(tmp_path / "out")

    def stream():
        return spark.readStream.schema(log.schema).parquet(str(src / "*"))

    streams.land_messages(stream(), out)
    n1 = streams.read_landed(spark, out).count()
    second.write.parquet(str(src / "part2"))
    streams.land_messages(stream(), out)
    landed = streams.read_landed(spark, out)
    keys = landed.select("offset").distinct().count()
    assert landed.count() == keys > n1
    assert keys == len(_accepted(tiny_dir))


def test_stream_latest_and_totals_match_python(spark, data_dir, tmp_path):
    acc = _accepted(data_dir)
    latest, totals = {}, defaultdict(lambda: [0, 0, 0, None, None, set()])
    for r, f in acc:
        if f[0] is not None:
            key = (r["timestamp"], r["partition"], r["offset"])
            if f[0] not in latest or key > latest[f[0]][0]:
                latest[f[0]] = (key, f)
        t = totals[f[0]]
        t[0] += 1
        t[1] += f[2] or 0
        t[2] += f[3] or 0
        t[3] = r["timestamp"] if t[3] is None else min(t[3], r["timestamp"])
        t[4] = r["timestamp"] if t[4] is None else max(t[4], r["timestamp"])
        if f[1] is not None:
            t[5].add(f[1])
    got = {r.fips_county: (r.offset, r.county_name, r.messages)
           for r in streams.stream_latest_per_county(spark, data_dir, str(tmp_path / "l")).collect()}
    counts = Counter(f[0] for _, f in acc if f[0] is not None)
    assert got == {k: (v[0][2], v[1][1], counts[k]) for k, v in latest.items()}
    got_t = {r.fips_county: (r.messages, r.cases_total, r.pop_total, r.names)
             for r in streams.stream_county_totals(spark, data_dir, str(tmp_path / "t")).collect()}
    assert got_t == {k: (v[0], v[1], v[2], len(v[5])) for k, v in totals.items()}


def test_stream_daily_counts_match_python(spark, data_dir, tmp_path):
    want = defaultdict(lambda: [0, 0, 0])
    for r, f in _accepted(data_dir):
        w = want[(r["timestamp"].date(), f[6])]
        w[0] += 1
        w[1] += f[2] or 0
        w[2] += f[3] or 0
    got = {(r.day, r.map_category): [r.messages, r.cases_total, r.pop_total]
           for r in streams.stream_daily_category_counts(spark, data_dir, str(tmp_path / "d")).collect()}
    assert got == dict(want)


def test_stream_dedup_drops_copies_and_retries(spark, data_dir, tmp_path):
    rows = sorted(_unique(data_dir), key=lambda r: r["offset"])
    want = set()
    by_value = defaultdict(list)
    for r in rows:
        k = (r["topic"], r["partition"], r["value"])
        retry = r["value"] is not None and any(
            o < r["offset"] and 0 <= (r["timestamp"] - ts).total_seconds() <= 600 for o, ts in by_value[k]
        )
        if r["value"] is not None:
            by_value[k].append((r["offset"], r["timestamp"]))
        if not retry:
            want.add(r["offset"])
    got = [r.offset for r in streams.stream_dedup_messages(spark, data_dir, str(tmp_path / "x")).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_retries_match_all_pairs(spark):
    rng = random.Random(4)
    rows = [("t", i % 2, i, rng.randrange(3_000), rng.choice("aab")) for i in range(400)]
    want = {b[2] for b in rows for a in rows if a[1] == b[1] and a[4] == b[4] and a[2] < b[2] and 0 <= b[3] - a[3] <= 100}
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, us long, digest string")
    got = [r.offset for r in streams.retries(df, 100).collect()]
    assert len(got) == len(want) and set(got) == want


def _split_log(spark, tmp_path, data_dir):
    log = spark.read.parquet(os.path.join(data_dir, "county_messages.parquet"))
    src = tmp_path / "split"
    src.mkdir()
    cut = log.selectExpr("percentile_approx(offset, 0.5)").first()[0]
    # offsets rise with time, so the second part arrives later, as in a live log
    log.where(f"offset <= {cut}").write.parquet(str(src / "a"))
    return log, src, cut


def test_dedup_stream_resumes_across_restart(spark, data_dir, tmp_path):
    log, src, cut = _split_log(spark, tmp_path, data_dir)
    out = str(tmp_path / "dedup")

    def run():
        streams.dedup_messages(spark.readStream.schema(log.schema).parquet(str(src / "*")), out)

    run()
    log.where(f"offset > {cut}").write.parquet(str(src / "b"))
    run()
    run()
    two = sorted(r.offset for r in streams.read_without_retries(spark, out).collect())
    one = sorted(r.offset for r in streams.stream_dedup_messages(spark, data_dir, str(tmp_path / "one")).collect())
    assert two == one


def test_keyed_upserts_resume_across_restart(spark, data_dir, tmp_path):
    log, src, cut = _split_log(spark, tmp_path, data_dir)
    out = str(tmp_path / "latest")

    def stream():
        return spark.readStream.schema(log.schema).parquet(str(src / "*"))

    streams.latest_per_county(stream(), out)
    log.where(f"offset > {cut}").write.parquet(str(src / "b"))
    streams.latest_per_county(stream(), out)
    streams.latest_per_county(stream(), out)
    from countyflow.streaming.sinks import read_keyed_table

    two = sorted(map(tuple, read_keyed_table(spark, out, "latest").collect()))
    one = sorted(map(tuple, streams.stream_latest_per_county(spark, data_dir, str(tmp_path / "one")).collect()))
    assert two == one


def _dims(data_dir):
    def rows(name):
        return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()

    latest = {}
    for r in rows("fips_states"):
        if r["fips_code"] not in latest or r["line_no"] > latest[r["fips_code"]][0]:
            latest[r["fips_code"]] = (r["line_no"], r["state_name"].upper())
    names = {k: v[1] for k, v in latest.items()}
    usa = defaultdict(list)
    for r in rows("state_population"):
        if r["region"] is not None:
            usa[r["region"].upper()].append(r["pop_2030"])
    peers = defaultdict(list)
    for r in rows("state_peers"):
        peers[r["us_state"]].append(r["peer_state"].upper())
    br = defaultdict(list)
    for r in rows("peer_population"):
        if r["territorial_unit"] is not None:
            br[r["territorial_unit"].upper()].append(r["pop_2030"])
    return names, usa, peers, br


def test_stream_enrichment_matches_python_joins(spark, data_dir, tmp_path):
    names, usa, peers, br = _dims(data_dir)
    want = Counter()
    for r, f in _accepted(data_dir):
        code = None if f[0] is None else str(f[0])
        fs = None if code is None else code[:2]
        name = names.get(fs)
        for up in (usa.get(name) or [None]) if name else [None]:
            for peer in (peers.get(name) or [None]) if name else [None]:
                for bp in (br.get(peer) or [None]) if peer else [None]:
                    want[(r["offset"], fs, name, up, peer, bp)] += 1
    got = Counter((r.offset, r.fips_state, r.state_name, r.usa_state_pop, r.br_state, r.br_state_pop)
                  for r in streams.stream_enriched_messages(spark, data_dir, str(tmp_path / "e")).collect())
    assert got == want


def test_stream_state_daily_matches_python(spark, data_dir, tmp_path):
    names, _, _, _ = _dims(data_dir)
    want = defaultdict(lambda: [0, 0, 0])
    for r, f in _accepted(data_dir):
        fs = None if f[0] is None else str(f[0])[:2]
        w = want[(r["timestamp"].date(), names.get(fs))]
        w[0] += 1
        if f[2] is not None and f[3] is not None:
            w[1] += f[2]
            w[2] += f[3]
    got = {(r.day, r.state_name): [r.messages, r.cases_total, r.pop_total]
           for r in streams.stream_state_daily_prevalence(spark, data_dir, str(tmp_path / "s")).collect()}
    assert got == dict(want)


def test_keyed_upsert_rewrites_only_touched_buckets(spark, tmp_path):
    import glob

    from countyflow.streaming.sinks import read_keyed_table, upsert_batch

    root = str(tmp_path)
    schema = "k long, v string"
    upsert_batch(spark.createDataFrame([(i, "a") for i in range(40)] + [(None, "n")], schema), root, "t", ["k"], 0)
    def files_by_bucket():
        out = {}
        for f in glob.glob(f"{root}/t/_bucket=*/*.parquet"):
            out.setdefault(os.path.dirname(f), set()).add((os.path.basename(f), os.path.getmtime(f)))
        return out

    before = files_by_bucket()
    upsert_batch(spark.createDataFrame([(3, "b"), (None, "m")], schema), root, "t", ["k"], 1)
    upsert_batch(spark.createDataFrame([(3, "b"), (None, "m")], schema), root, "t", ["k"], 1)  # replayed batch
    rows = dict((r.k, r.v) for r in read_keyed_table(spark, root, "t").collect())
    assert len(rows) == 41 and rows[3] == "b" and rows[None] == "m" and rows[4] == "a"
    after = files_by_bucket()
    unchanged = [b for b in before if after.get(b) == before[b]]
    assert len(unchanged) == len(before) - 2
