"""The job catalogue, the command line and the settings helper."""

from __future__ import annotations

import inspect

from viewpulse.__main__ import main
from viewpulse.jobs import JOBS
from viewpulse.session import cluster_settings


def test_every_job_takes_a_session_and_a_tables_folder():
    assert len(JOBS) == 55
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert params[:2] == ["spark", "tables_dir"], name
        assert job.__doc__, name


def test_cli_lists_jobs(capsys):
    assert main(["--list"]) == 0
    assert "top_publishers" in capsys.readouterr().out.split()


def test_settings_scale_with_input():
    small, large = cluster_settings(10 << 30), cluster_settings(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.enabled"] == "true"


def test_cli_writes_a_job_result(spark, sf001, scratch):
    out = f"{scratch}/top"
    assert main(["top_publishers", sf001, out]) == 0
    written = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in written] == list(range(1, 11))
    assert written[0]["count"] >= written[-1]["count"]
