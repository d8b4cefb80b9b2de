"""The command-line entry point lists the jobs and stores a job's result."""

from keyfall.__main__ import available_jobs, main
from keyfall.session import scratch_path


def test_cli_lists_and_runs_a_job(spark, data_dir, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(available_jobs()) and any(line.startswith("word_stats") for line in listed)
    out = scratch_path(spark, "t_cli")
    assert main(["session_totals", f"{data_dir}/sf0.01", out]) == 0
    stored = spark.read.parquet(out).first()
    assert stored.total_sessions == spark.read.parquet(f"{data_dir}/sf0.01/sessions.parquet").count()
