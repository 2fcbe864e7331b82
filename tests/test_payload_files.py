import datetime as dt
import json

from countyflow.sources import payload_files
from countyflow.sources.payload_files import land_payload_files, read_payload_files


def test_downloads_wait_for_their_other_half(spark, tmp_path):
    """Downloads made up for the test, one file at a time."""
    folder, root = tmp_path / "in", str(tmp_path / "out")
    (folder / "day").mkdir(parents=True)

    def header(i, body_bytes=4, **more):
        when = f"2031-01-0{i}T01:02:03.00000{i}Z"
        (folder / "day" / f"{i}.json").write_text(json.dumps({"fetch_id": i, "url": 'a "ü"\n', "fetched_at": when, "body_bytes": body_bytes} | more))

    body = lambda i, content: (folder / "day" / f"{i}.body").write_bytes(content)
    landed = lambda: sorted((r.fetch_id, r.body and bytes(r.body)) for r in land_payload_files(spark, str(folder), root).collect())
    table = lambda: sorted((r.fetch_id, r.body and bytes(r.body)) for r in read_payload_files(spark, str(folder)).collect())
    header(1, status=200, content_type="text/html")
    body(1, b"\x00\xff\r\n")
    header(2)
    body(3, b"early")
    header(4, body_bytes=None)
    body(5, b"")
    header(5, body_bytes=0)
    assert landed() == table() == [(1, b"\x00\xff\r\n"), (4, None), (5, b"")]
    body(2, b"late")
    assert landed() == table() == [(1, b"\x00\xff\r\n"), (2, b"late"), (4, None), (5, b"")]
    header(3)
    assert landed() == table() == [(1, b"\x00\xff\r\n"), (2, b"late"), (3, b"early"), (4, None), (5, b"")]
    assert landed() == table()
    for rows in (read_payload_files(spark, str(folder)), land_payload_files(spark, str(folder), root)):
        first = rows.where("fetch_id = 1").first()
        assert (first.source, first.url, first.status, first.content_type) == (None, 'a "ü"\n', 200, "text/html")
        assert first.fetched_at == dt.datetime(2031, 1, 1, 1, 2, 3, 1)


def test_many_files_are_looked_up_in_few_tasks(spark, tmp_path, monkeypatch):
    """Downloads made up for the test, without bodies."""
    folder, runs, wait = tmp_path / "in", [], payload_files.await_caught_up
    folder.mkdir()
    for i in range(200):
        (folder / f"{i}.json").write_text(json.dumps({"fetch_id": i}))
    monkeypatch.setattr(payload_files, "await_caught_up", lambda query: (runs.append(str(query.runId)), wait(query)))
    usual = spark.conf.get(payload_files.LOOK_UPS)
    assert land_payload_files(spark, str(folder), str(tmp_path / "out")).count() == 200
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(runs[0]) for stage in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= payload_files.LOOK_UP_TASKS
    assert spark.conf.get(payload_files.LOOK_UPS) == usual
