import pytest

from edgeloom.cli import main
from edgeloom.jobs.registry import JOBS
from edgeloom.sources.store import TableStore


def test_lists_all_jobs_when_no_job_is_given(capsys):
    main([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_job_accepts_options_and_writes_output(spark, sample_tables, tmp_path):
    path_args = ["--tables", sample_tables, "--output", str(tmp_path)]
    main(["top_degree_courses", *path_args, "--option", "limit=2"])
    assert TableStore(spark, tmp_path).read("top_degree_courses").count() == 6


def test_unknown_option_error_lists_valid_options(capsys):
    with pytest.raises(SystemExit):
        main(["top_degree_courses", "--option", "size=2"])
    assert "['limit']" in capsys.readouterr().err
