"""The command line runs a batch job end to end and validates its arguments."""

from __future__ import annotations

import pytest

from campus_lake.__main__ import main, parse_args
from tests.conftest import scale_dir


def test_arguments_are_checked():
    with pytest.raises(SystemExit):
        parse_args(["gold_refresh"])
    with pytest.raises(SystemExit):
        parse_args(["silver_stream", "--lake", "/x"])
    assert parse_args(["silver_stream", "--lake", "/x", "--table", "notes"]).every == "5 minutes"


def test_batch_job_runs(spark, scratch_dir, capsys):
    main(["silver_refresh", "--raw", scale_dir("odd"), "--lake", scratch_dir])
    out = capsys.readouterr().out
    assert "etudiants" in out and "row_count" in out
