import datetime as dt
import random
from itertools import groupby

import pytest

from countyflow.sources.messages import MESSAGE_SCHEMA, read_messages, subscribe_stream
from countyflow.streaming.gaps import alert_on_gaps, message_gap_alerts, open_alerts, message_spans, read_open_alerts

HOUR = dt.timedelta(hours=1)


def expected_alerts(rows):
    """Gaps by walking over all offsets of each log; rows are (topic, partition, offset, time, accepted)."""
    out = set()
    for place, own in groupby(sorted(set(rows)), key=lambda r: r[:2]):
        seen = {offset: (time, accepted) for _, _, offset, time, accepted in own}
        good = sorted(o for o, (_, accepted) in seen.items() if accepted)
        for a, b in zip(good, good[1:]):
            noticed = max(seen[o][0] for o in good if o <= b)
            if b > a + 1 and max(seen[o][0] for o in good) > noticed + HOUR:
                out.add((*place, a + 1, b - 1, noticed, sum(o not in seen for o in range(a + 1, b))))
    return out


def is_object(value):
    import json

    try:
        return isinstance(json.loads(bytes(value or b"").decode("utf-8", "replace")), dict)
    except ValueError:
        return False


def test_alerts_of_the_log(spark, data_dir):
    rows = [(r.topic, r.partition, r.offset, r.timestamp, is_object(r.value)) for r in read_messages(spark, data_dir).collect()]
    got = [tuple(r) for r in message_gap_alerts(spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_alerts(rows)


@pytest.fixture(scope="module")
def made_up_log():
    """Two partitions with lost and broken messages, some of which arrive late."""
    rng, start = random.Random(11), dt.datetime(2031, 3, 1)
    rows = []
    for partition in (0, 1):
        for offset in range(100, 400):
            if rng.random() < 0.8:
                time = start + offset * dt.timedelta(minutes=1) - (dt.timedelta(days=2) if rng.random() < 0.05 else dt.timedelta(0))
                rows.append(("t", partition, offset, time, rng.random() < 0.9))
    return rows


def written(spark, rows, path):
    messages = [(t, p, o, time, 0, None, bytearray(b"{}" if good else b"[")) for t, p, o, time, good in rows]
    spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_alerts_do_not_depend_on_batches(spark, made_up_log, tmp_path):
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    rows = made_up_log[:]
    random.Random(2).shuffle(rows)
    late = {offset for _, _, offset, _, _ in rows[:40]}
    portions = [[r for r in rows if r[2] not in late and r[2] < 250], [r for r in rows if r[2] not in late and r[2] >= 240], [r for r in rows if r[2] in late]]
    opened = set()
    for i, portion in enumerate(portions):
        written(spark, portion, log)
        for _ in range(2):  # the second run finds nothing new
            alert_on_gaps(subscribe_stream(spark, log), out)
        assert {tuple(r) for r in read_open_alerts(spark, out).collect()} == expected_alerts([r for p in portions[: i + 1] for r in p])
        for r in spark.read.parquet(f"{out}/alerts").where(f"batch = {i}").collect():
            gap = (r.partition, r.first_offset, r.last_offset)
            assert (gap in opened) == (r.event == "closed")
            opened ^= {gap}
        assert opened == {(r.partition, r.first_offset, r.last_offset) for r in read_open_alerts(spark, out).collect()}


def test_spans_grow_with_gaps(spark):
    messages = spark.range(50_000).selectExpr(
        "'t' topic", "0 partition", "id offset", "timestamp_seconds(id) timestamp", "0 timestampType", "cast(null as binary) key", "cast(if(id = 7, '', '{}') as binary) value"
    )
    spans = message_spans(messages)
    assert spans.count() == 3
    assert [tuple(r)[2:4] + (r.absent,) for r in open_alerts(spans).collect()] == [(7, 7, 0)]
