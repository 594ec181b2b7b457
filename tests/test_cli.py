"""The command-line runner lists jobs and stores a job's result."""

import os

from cadence import jobs
from cadence.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(available_jobs()) and "track_fact" in listed


def test_runs_a_job_into_a_folder(spark, odd_dir, scratch):
    out = os.path.join(scratch, "genres")
    assert main(["dim_genre", odd_dir, out]) == 0
    assert spark.read.parquet(out).count() == jobs.dim_genre(spark, odd_dir).count()
