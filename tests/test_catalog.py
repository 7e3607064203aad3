"""The job catalogue and the command line."""

from oenolytics.__main__ import main
from oenolytics.catalog import jobs


def test_catalog_lists_every_job_once():
    registry = jobs()
    assert len(registry) >= 80
    assert "union_cohorts" in registry and "union_cohorts_job" not in registry
    assert "classify_tasty_pooled" in registry and "streaming_word_count" in registry


def test_command_line_lists_jobs(capsys):
    assert main(["list"]) == 0
    assert "correlation_matrix" in capsys.readouterr().out


def test_command_line_runs_a_job(spark, sf_small, capsys):
    assert main(["sample_counts", sf_small, "--show", "5"]) == 0
    assert "white" in capsys.readouterr().out
