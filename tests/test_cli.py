from countyflow.__main__ import jobs, main


def test_cli_lists_and_runs_a_job(spark, tiny_dir, tmp_path, capsys):
    assert {"enrich_counties", "ingest_stream", "scan_payloads"} <= set(jobs())
    out = str(tmp_path / "syp")
    assert main(["state_year_prevalence", tiny_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert "wrote" in capsys.readouterr().out
