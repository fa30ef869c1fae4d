import inspect
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from almanac.cli import find_jobs, main


def test_cli_runs_job_with_options_and_writes_output(spark, awkward_dir, tmp_path):
    main(
        [
            "series_as_of",
            awkward_dir,
            "--as-of",
            "2005-02-15",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert max(pq.read_table(tmp_path / "out")["released_on"].to_pylist()) == date(
        2005, 2, 15
    )


def test_every_job_namespaces_its_run_ids():
    jobs_with_run_id = {
        name: job
        for name, job in find_jobs().items()
        if "run_id" in inspect.signature(job).parameters
    }
    assert [
        name for name, job in jobs_with_run_id.items() if inspect.unwrap(job) is job
    ] == []


def test_every_job_has_docstring_and_readme_entry():
    readme = Path(__file__).parent.with_name("README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in find_jobs().items()
        if not job.__doc__ or f"`{name}`" not in readme
    ] == []
