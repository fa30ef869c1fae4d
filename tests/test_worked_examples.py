"""Small test cases with hand-calculated expected results. All files, URLs and errors are synthetic."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pytest import approx

from almanac.cli import find_jobs
from almanac.plans.outcomes import RUN_OUTCOMES
from almanac.sources.warehouse import Warehouse
from tests.support import (
    at,
    make_change_set,
    make_dataset,
    make_download,
    friday_of_week,
    make_import_job,
    make_product,
    revision,
    collect_sorted_rows,
    write_tables,
)

JOBS = find_jobs()
JAN, FEB, MAR, APR = (date(2020, month_number, 1) for month_number in (1, 2, 3, 4))
_id_counter = count()


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given input tables, assert its output schema, and return the sorted rows."""

    def run_job(job_name, expected_schema, **tables):
        result_df = JOBS[job_name](spark, write_tables(tmp_path / "in", tables))
        assert [f"{column} {dtype}" for column, dtype in result_df.dtypes] == " ".join(
            expected_schema.split()
        ).split(", ")
        return collect_sorted_rows(result_df)

    return run_job


def month(offset):
    return date(2020 + offset // 12, offset % 12 + 1, 1)


def make_observation(
    obs_date, value, released_on=date(2023, 1, 1), series_id="S", **changes
):
    row = {
        "obs_id": next(_id_counter),
        "dataset_name": "a",
        "series_id": series_id,
        "released_on": released_on,
    }
    return {
        **row,
        "obs_date": obs_date,
        "value": None if value is None else Decimal(value),
        **changes,
    }


def make_monthly_observations(values, **changes):
    return [
        make_observation(month(offset), value, **changes)
        for offset, value in enumerate(values)
    ]


def source(dataset_name, asset_name, **changes):
    return {
        "source_id": next(_id_counter),
        "dataset_name": dataset_name,
        "asset_name": asset_name,
        **changes,
    }


def poll(job_id, seq, seconds, state, errors=None):
    return {
        "job_id": job_id,
        "seq": seq,
        "observed_at": at(0, seconds),
        "state": state,
        "errors": errors,
    }


def test_check_series(run):
    invalid_csv = b"DATE,F\n2020-04-01,.\n2020-01-01,1\n2020-01-15,2\nno date\n"
    files = {
        "bare": b"DATE,B",
        "broken": b"<html>",
        "flawed": invalid_csv,
        "good": b"DATE,G\n2020-02-01,2\n2020-01-01,1",
    }
    assert (
        run(
            "check_series",
            """dataset_name string, asset_name string, series_id string, expected_start date, first_date date,
        last_date date, n_rows bigint, missing_months bigint, repeated_months bigint, n_off_day bigint, n_null bigint,
        n_malformed bigint, passes boolean""",
            downloads=[
                make_download("a", name, content) for name, content in files.items()
            ],
            asset_sources=[
                source("a", "good", first_month=start) for start in (MAR, JAN)
            ],
        )
        == [
            ("a", "bare", "B", date(1960, 1, 1), None, None, 0, 0, 0, 0, 0, 0, False),
            ("a", "flawed", "F", date(1960, 1, 1), JAN, APR, 3, 2, 1, 1, 1, 1, False),
            ("a", "good", "G", JAN, JAN, FEB, 2, 0, 0, 0, 0, 0, True),
        ]
    )


def test_check_series_names(spark, tmp_path):
    files = {
        "matches": b"DATE,S",
        "case_differs": b"DATE,s",
        "other_series": b"DATE,T",
        "bad_file": b"S",
    }
    files |= {"not_delivered": None, "undocumented": b"DATE,S"}
    tables = {
        "downloads": [
            make_download("a", name, content) for name, content in files.items()
        ],
        "asset_sources": [
            source("a", name, series_id=None if name == "undocumented" else "S")
            for name in files
        ],
    }
    result_df = JOBS["check_series_names"](spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(result_df, "asset_name", "verdict") == [
        (name, name) for name in sorted(files)
    ]


def test_resolve_job_states(run):
    assert run(
        "resolve_job_states",
        "job_id string, state string, ended_at timestamp, errors array<string>, n_polls bigint",
        import_jobs=[make_import_job("unpolled", "r")],
        job_events=[
            *[poll("by time", 1, 9, "COMPLETED"), poll("by time", 2, 5, "ERROR", ["E"])]
            * 2,
            poll("by seq", 2, 5, "ERROR", ["E"]),
            poll("by seq", 1, 5, "COMPLETED", ["ignored"]),
            poll("lower case", 1, 5, "completed"),
        ],
    ) == [
        ("by seq", "COMPLETED", at(0, 5), None, 2),
        ("by time", "ERROR", at(0, 5), ["E"], 2),
        ("lower case", "PENDING", None, None, 1),
        ("unpolled", "PENDING", None, None, 0),
    ]


def test_series_as_of(run):
    earlier_release_date = date(2023, 3, 1)
    as_of_date = date(2023, 6, 30)
    history = [
        make_observation(JAN, 2, as_of_date),
        make_observation(date(2020, 1, 15), 1, earlier_release_date),
        make_observation(JAN, 3, date(2023, 7, 1)),
    ]
    history += [
        make_observation(FEB, 4, earlier_release_date),
        make_observation(FEB, None, earlier_release_date),
        make_observation(MAR, 5, corrupt_record="?"),
    ]
    assert run(
        "series_as_of",
        "series_id string, month date, value decimal(18,4), released_on date, n_releases bigint",
        series_history=history,
    ) == [("S", JAN, 2, as_of_date, 2), ("S", FEB, None, earlier_release_date, 1)]


def test_series_restatements(run):
    history = make_monthly_observations(
        [10, 10, 10, 10, 10, None]
    ) + make_monthly_observations([11, 6, 14, None, 10], released_on=date(2023, 2, 1))
    assert (
        run(
            "series_restatements",
            """series_id string, n_months bigint, n_withdrawn bigint, n_restated bigint, mean_shift double,
        mean_abs_shift double, largest_month date""",
            series_history=history,
        )
        == [("S", 5, 1, 3, approx(1 / 3), 3, FEB)]
    )


def test_series_coverage_break(run):
    values_by_release_day = {
        1: [1, 1, 1],
        15: [10, 30, None],
        16: [11, 33, 5, 5],
        17: [99],
    }
    history = [
        row
        for day, values in values_by_release_day.items()
        for row in make_monthly_observations(values, released_on=date(2005, 2, day))
    ]
    assert (
        run(
            "series_coverage_break",
            """series_id string, n_months bigint, first_month date, last_month date, old_sum decimal(38,4),
        new_sum decimal(38,4), link_factor double""",
            series_history=history,
        )
        == [("S", 2, JAN, FEB, 40, 44, approx(1.1))]
    )


def test_series_monthly_grid(run):
    assert (
        run(
            "series_monthly_grid",
            """series_id string, month date, value decimal(18,4), is_filled boolean, carried decimal(18,4),
        interpolated double""",
            series_history=make_monthly_observations([1, None, None, 7, None]),
        )
        == [
            ("S", JAN, 1, False, 1, 1),
            ("S", FEB, None, True, 1, 3),
            ("S", MAR, None, True, 1, 5),
            ("S", APR, 7, False, 7, 7),
        ]
    )


def test_series_annual_totals(run):
    assert run(
        "series_annual_totals",
        "series_id string, year int, n_months bigint, complete boolean, units double, growth double",
        series_history=make_monthly_observations([1, 3] * 6 + [3] * 12 + [9]),
    ) == [
        ("S", 2020, 12, True, 2000, None),
        ("S", 2021, 12, True, 3000, 0.5),
        ("S", 2022, 1, False, 9000, None),
    ]


def test_series_growth_rates(run):
    rows = run(
        "series_growth_rates",
        """series_id string, month date, value decimal(18,4), monthly_growth double, yearly_growth double,
        mean_12 double""",
        series_history=make_monthly_observations([4, 0, *[2] * 10, 16, None, 3]),
    )
    assert [row[3:] for row in rows[:3]] == [
        (None, None, None),
        (-1, None, None),
        (None, None, None),
    ]
    assert [row[3:] for row in rows[11:]] == [
        (0, None, 2),
        (7, 3, 3),
        (None, 0.5, None),
    ]


def test_series_outliers(run):
    # Month-over-month changes are +1 (x6), -1 (x6), 0, -8 and +9: median 0, median absolute deviation 1.
    values = [10, 11] * 6 + [10, 10, 2, 11]
    assert run(
        "series_outliers",
        "series_id string, month date, value decimal(18,4), change decimal(19,4), score double",
        series_history=make_monthly_observations(values)
        + make_monthly_observations(values[4:], series_id="too short"),
    ) == [("S", month(15), 11, 9, 9)]


def test_series_release_lags(run):
    lag_days_by_month = {JAN: 400, FEB: 410, MAR: 430, APR: 420}
    history = [
        make_observation(
            obs_date, 1, month(obs_date.month) + timedelta(days=lag_days - 1)
        )
        for obs_date, lag_days in lag_days_by_month.items()
    ]
    assert (
        run(
            "series_release_lags",
            """series_id string, n_months bigint, min_lag_days int, median_lag_days int, max_lag_days int, last_month date,
        next_due date""",
            series_history=history,
        )
        == [("S", 3, 410, 420, 430, APR, date(2020, 5, 31) + timedelta(days=420))]
    )


def test_check_seasonal_adjustment(run):
    assert run(
        "check_seasonal_adjustment",
        "series_id string, n_changes bigint, seasonal_share double, chance_share double, peak_month int",
        series_history=make_monthly_observations(
            [5 * (offset % 12 == 6) for offset in range(25)]
        )
        + make_monthly_observations([1] * 24, series_id="short"),
    ) == [("S", 24, approx(1), approx(11 / 23), 7)]


def test_dataset_monthly_totals(run):
    assert (
        run(
            "dataset_monthly_totals",
            """dataset_name string, month date, n_series bigint, total decimal(38,4), top_series_id string,
        n_matched bigint, matched_growth double""",
            series_history=make_monthly_observations([2, 3])
            + make_monthly_observations([None, 3], series_id="R"),
        )
        == [("a", JAN, 1, 2, "S", 0, None), ("a", FEB, 2, 6, "R", 1, 0.5)]
    )


def test_source_reliability(run):
    attempts = [
        ("x", 1, b""),
        ("y", 1, None),
        ("y", 3, b"1"),
        ("z", 5, None),
        ("z", 6, b"too late"),
    ]
    downloads = [
        make_download("a", name, content, attempt=attempt, url="https://H.example:1/")
        for name, attempt, content in attempts
    ]
    assert (
        run(
            "source_reliability",
            """host string, run_date date, n_fetches bigint, n_first_try bigint, n_recovered bigint, n_exhausted bigint,
        mean_tries double, pause_ms bigint""",
            downloads=[*downloads, *downloads, make_download("b", "x", b"")],
        )
        == [
            ("h.example", friday_of_week(0), 3, 1, 1, 1, 3, 1400),
            ("unknown", friday_of_week(0), 1, 1, 0, 0, 1, 0),
        ]
    )


def test_fetch_outage_streaks(run):
    downloads = [
        make_download("a", "x", None, week, error=f"E{week}") for week in (0, 3, 5)
    ] + [make_download("a", "x", b"", 4)]
    assert (
        run(
            "fetch_outage_streaks",
            """dataset_name string, asset_name string, first_run_date date, last_run_date date, n_runs bigint,
        recovered_on date, last_error string""",
            downloads=downloads,
        )
        == [
            (
                "a",
                "x",
                friday_of_week(0),
                friday_of_week(3),
                2,
                friday_of_week(4),
                "E3",
            ),
            ("a", "x", friday_of_week(5), friday_of_week(5), 1, None, "E5"),
        ]
    )


def test_missed_runs(run):
    saturday = friday_of_week(1) + timedelta(days=1)
    downloads = [
        make_download("a", "x", None, run_date=run_date)
        for run_date in (friday_of_week(0), saturday, friday_of_week(2))
    ]
    assert run(
        "missed_runs",
        "dataset_name string, due_date date, previous_run_date date, next_run_date date",
        dataset_catalog=[make_dataset("a"), make_dataset("never run")],
        downloads=[*downloads, make_download("unlisted", "x", b"", week=3)],
    ) == [
        ("a", friday_of_week(1), friday_of_week(0), saturday),
        ("a", friday_of_week(3), friday_of_week(2), None),
    ]


def test_asset_freshness(run):
    download_specs = [
        ("old", b"A", 0),
        ("old", b"B", 1),
        ("old", b"A", 7),
        ("a", b"A", 2),
        ("dead", None, 7),
    ]
    assert run(
        "asset_freshness",
        "dataset_name string, asset_name string, last_success_on date, last_new_on date, age_days int, status string",
        asset_sources=[source("a", name) for name in (None, "dead", "old")],
        downloads=[make_download("a", *spec) for spec in download_specs],
    ) == [
        ("a", "a", friday_of_week(2), friday_of_week(2), 35, "fresh"),
        ("a", "dead", None, None, None, "never_fetched"),
        ("a", "old", friday_of_week(7), friday_of_week(1), 42, "stale"),
    ]


def test_shared_source_groups(run):
    asset_urls = [
        ("a", "1", "x://1"),
        ("b", "1", "x://1"),
        ("b", "2", "x://2"),
        ("c", "1", "x://2"),
    ]
    asset_urls += [("d", "1", "x://2"), ("d", "1", "ask"), ("e", "1", "ask")]
    assert run(
        "shared_source_groups",
        "dataset_name string, group_name string, n_datasets bigint, n_urls bigint",
        asset_sources=[
            source(dataset_name, asset_name, url=url)
            for dataset_name, asset_name, url in asset_urls
        ],
    ) == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("c", "a", 3, 2),
        ("d", "d", 1, 0),
        ("e", "e", 1, 0),
    ]


def test_run_outcomes_covers_all_outcomes_and_partitions_by_run_date(
    spark, root, tmp_path
):
    """Each dataset is named after its expected outcome."""
    status_codes = {
        "up_to_date": 200,
        "published": 200,
        "finalize_failed": 500,
        "publish_failed": 500,
    }
    status_codes |= dict.fromkeys(
        ("invalid_config", "fetch_failed", "import_failed", "import_pending")
    )
    status_codes |= dict.fromkeys(("initial_revision", "product_not_found"))
    revision_overrides = {
        "finalize_failed": {"finalized": None},
        "initial_revision": {"product_id": "blank"},
        "product_not_found": {"product_id": "gone"},
    }
    downloads = [
        make_download(name, "x", None if name == "fetch_failed" else b"")
        for name in status_codes
    ]
    tables = {
        "dataset_catalog": [
            make_dataset(name) for name in status_codes if name != "invalid_config"
        ],
        "products": [make_product()],
        "downloads": [
            *downloads,
            make_download("published", "x", b"", week=1),
            make_download("published", "x", b"", week=13),
        ],
        "revisions": [
            revision(name, name, **revision_overrides.get(name, {}))
            for name in status_codes
            if name != "up_to_date"
        ],
        "import_jobs": [
            make_import_job(name, name)
            for name in ("import_failed", "import_pending", "published")
        ],
        "job_events": [
            poll("import_failed", 1, 0, "ERROR"),
            poll("published", 1, 0, "COMPLETED"),
        ],
        "change_sets": [
            make_change_set("published"),
            make_change_set("publish_failed", change_set_id=""),
        ],
    }
    JOBS["run_outcomes"](spark, write_tables(tmp_path / "in", tables), root)

    outcomes_df = Warehouse(spark, root).read(RUN_OUTCOMES)
    assert collect_sorted_rows(
        outcomes_df.filter(outcomes_df.run_date == friday_of_week(0))
    ) == [
        (
            name,
            friday_of_week(0),
            None if name == "up_to_date" else name,
            name,
            status_codes[name],
        )
        for name in sorted(status_codes)
    ]
    assert collect_sorted_rows(
        outcomes_df.filter(outcomes_df.run_date > friday_of_week(0))
    ) == [("published", friday_of_week(1), None, "up_to_date", 200)]
    assert len(list(Path(root, RUN_OUTCOMES.name).glob("*/run_date=*"))) == 2
