"""Generate small random input tables with frequent edge cases: ties, nulls, duplicates and unsafe names.

All data is synthetic, including the deliberately corrupted files and JSON. Values are sampled
from short lists, so that rows collide in every way the schemas allow.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, cycle
from random import Random

from tests.support import (
    Row,
    at,
    make_dataset,
    make_download,
    friday_of_week,
    md5,
    multipart,
    make_product,
    revision,
    stored,
)

DATASETS = [
    "a",
    "A",
    "b c",
    "d/e",
    "é住😀",
    "￮",
    "n" * 53,
    "n" * 54,
    "",
    "..",
    "50% [x]",
    'q"\\',
    *"fghijklm",
]
VALID_ASSET_NAMES = [
    "one",
    "Two 2",
    "raw/By Area/x",
    "_hidden",
    ".dot",
    "",
    "50% +#[a]",
    "/x",
    "x.csv",
    "Île",
]
UNSAFE_ASSET_NAMES = ["ONE", "raw/../up", "raw//twice", "é" * 126, "nul\0"]
EDGE_CASE_URLS = [None, "", "ask", "://", "HTTP://Host.example:80/a", "x://h?u=y://z"]
URLS = [*EDGE_CASE_URLS, *(f"https://h{n % 3}.example/{n}" for n in range(40))]
PRODUCTS = ["p"] * 6 + ["q", "blank", "blank", "Blank", "gone"]
WEEKS = [6, 7, 8, 9, 11, 12, 13]
SECONDS = [0, 0, 1, 1, 2, 2.5, 60, 899.999999, 900, 900.000001, 901, 2000]

MALFORMED_FILES = [
    b"",
    b"\n",
    b"<html>busy</html>",
    b"DATE,",
    b"DATE,\r\n",
    b"DATE,S",
    b"DATE,S\r\r\n2020-01-01,1",
    b"date,S\n",
    b"DATE,S,T\n",
    b"DATE,S\n2020-01-01,\xff",
    b"\xef\xbb\xbf",
    b"\xef\xbb\xbf\xef\xbb\xbfDATE,S\n",
    b"\xff,\xfe\n1",
    b"DATE,S\n\xed\xa0\x80",
    b"1st Col,,__a--B__,\xc3\x9cber,\xe2\x84\xaa\rrest\xff",
    b"x" * 1024,
    b"x" * 30_000,
]
EDGE_CASE_LINES = [
    "",
    " ",
    "\r",
    "2020-01-01,1.0",
    "2020-01-01,01",
    "2020-01-15,3",
    "2020-02-29,4",
    "2021-02-29,4",
    "1900-02-29,1",
    "2020-13-01,1",
    "2020-1-01,1",
    "2020-03-01,",
    "2020-03-01,.",
    "2020-03-01,-0",
    "2020-03-01,0",
    "2020-03-01,1.",
    "2020-03-01,.5",
    "2020-03-01,+1",
    "2020-03-01,1e3",
    "2020-03-01,1.23456",
    "2020-03-01, 1",
    '2020-03-01,"1"',
    "2020-03-01,1,2",
    "2020-03-01,٣",
    "2020-03-01,1\u2028",
    "2020-09-01,-99999999999999.9999",
    "2020-09-01,999999999999999",
    "0001-01-01,1",
    "9999-12-31,1",
    "2020-03-01",
    "DATE,S",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    rng = Random(seed)
    assets = {
        name: rng.sample(VALID_ASSET_NAMES, rng.randint(1, 3))
        + rng.choices(UNSAFE_ASSET_NAMES, k=rng.random() < 0.25)
        for name in [*DATASETS, "not in the catalog"]
    }
    downloads = _generate_downloads(rng, assets)
    catalog = [_generate_dataset(rng, name) for name in DATASETS]
    objects = _generate_objects(rng, catalog, downloads)
    revisions = _generate_revisions(rng)
    jobs, revision_assets = _generate_imports(rng, revisions, objects)
    return {
        "dataset_catalog": catalog,
        "catalog_edits": _with_duplicates(rng, _generate_edits(rng)),
        "products": [make_product(name) for name in ("p", "q", "blank", "")],
        "asset_sources": _generate_sources(rng, assets),
        "downloads": _with_duplicates(rng, downloads),
        "stored_objects": objects,
        "revisions": revisions,
        "import_jobs": jobs,
        "job_events": _with_duplicates(rng, _generate_events(rng, jobs)),
        "revision_assets": _with_duplicates(rng, revision_assets),
        "change_sets": _with_duplicates(rng, _generate_change_sets(rng, revisions)),
        "series_history": _generate_history(rng),
    }


def _with_duplicates(rng: Random, rows: list[Row]) -> list[Row]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _with_ids(rng: Random, column: str, rows: list[Row]) -> list[Row]:
    return [
        {**row, column: row_id}
        for row, row_id in zip(rows, rng.sample(range(-5, 2 * len(rows)), len(rows)))
    ]


def _choose_with_bias(rng: Random, default, *alternatives, share: float = 0.8):
    return default if rng.random() < share else rng.choice(alternatives)


def _generate_dataset(rng: Random, name: str) -> Row:
    return make_dataset(
        name,
        bucket=_choose_with_bias(
            rng, "main", None, "", " ", "..", "x/y", "side", "side"
        ),
        data_set_arn=_choose_with_bias(
            rng, f"arn:x/{name}", None, "", "no slash", "/", "a/b/c", share=0.85
        ),
        product_id=_choose_with_bias(rng, rng.choice(PRODUCTS), None, "", share=0.95),
        product_name=_choose_with_bias(rng, "Name", None, "😀" * 72, "x" * 73),
        region=rng.choice([None, "north"]),
    )


def _generate_edits(rng: Random) -> list[Row]:
    def generate_setting() -> Row | None:
        name = rng.choice(
            ["bucket", "bucket", "data_set_arn", "product_id", "product_name", "region"]
        )
        setting = {"name": name, "value": rng.choice([None, "", "u", "v", "w"])}
        return _choose_with_bias(
            rng, setting, None, {"name": None}, {"name": "Bucket"}, share=0.93
        )

    edits = [
        {
            "dataset_name": rng.choice([*DATASETS[:14], "new", "newer"]),
            "edited_at": at(14, rng.choice(SECONDS)),
            "action": _choose_with_bias(
                rng, "set", "delete", "delete", "delete", None, "SET", share=0.65
            ),
            "settings": _choose_with_bias(
                rng, [generate_setting() for _ in range(rng.randint(0, 3))], None
            ),
        }
        for _ in range(70)
    ]
    return _with_ids(rng, "edit_id", edits)


def _generate_sources(rng: Random, assets: dict[str, list[str]]) -> list[Row]:
    series_ids = cycle([None, "S", "S0", "S1", "s2", "T", "u"])
    sources = [
        {
            "dataset_name": dataset_name,
            "asset_name": asset_name,
            "url": rng.choice(URLS),
            "series_id": next(series_ids),
            "first_month": rng.choice([None, date(2020, 1, 1)]),
        }
        for dataset_name, asset_names in assets.items()
        for asset_name in rng.choices(
            [*asset_names, *asset_names, None, dataset_name], k=rng.randint(1, 5)
        )
    ]
    return _with_ids(rng, "source_id", sources)


def _generate_series_file(rng: Random, series_id: str) -> bytes:
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_FILES)
    lines = [
        f"2020-0{month}-01,{_choose_with_bias(rng, 1, 2, '')}"
        for month in range(1, rng.randint(2, 5))
    ]
    lines += rng.choices(EDGE_CASE_LINES, k=rng.choice([0, 0, 1, 4]))
    newline = rng.choice(["\n", "\r\n"])
    header = f"{_choose_with_bias(rng, '', chr(0xFEFF))}DATE,{_choose_with_bias(rng, series_id, 's', 'S 2', share=0.9)}"
    return (newline.join([header, *lines]) + rng.choice(["", newline, "\r"])).encode()


def _generate_downloads(rng: Random, assets: dict[str, list[str]]) -> list[Row]:
    rows = []
    for dataset_name, asset_names in list(assets.items())[1:]:
        weeks = sorted(rng.sample(WEEKS, rng.randint(1, len(WEEKS))))
        run_date_offset = timedelta(days=_choose_with_bias(rng, 0, -2, 2))
        for asset_name in asset_names:
            series_id = rng.choice(["S0", "S1", "S2", "T", "U", "V"])
            files = [_generate_series_file(rng, series_id) for _ in range(3)]
            current_file = files[0]
            for week in weeks:
                current_file = _choose_with_bias(rng, current_file, *files, share=0.4)
                for attempt in _choose_with_bias(
                    rng,
                    [1],
                    [],
                    [1, 1],
                    [1, 2, 3],
                    [2, 5, 5],
                    [0, 6],
                    [5, 6],
                    share=0.6,
                ):
                    fetched_at = at(week, rng.choice(SECONDS))
                    delay = _choose_with_bias(
                        rng,
                        timedelta(0),
                        timedelta(days=7),
                        timedelta(days=7, microseconds=1),
                        timedelta(days=17),
                    )
                    rows.append(
                        make_download(
                            dataset_name,
                            asset_name,
                            _choose_with_bias(rng, current_file, None, None, files[1]),
                            run_date=friday_of_week(week) + run_date_offset,
                            attempt=attempt,
                            url=rng.choice(URLS),
                            fetched_at=fetched_at,
                            received_at=fetched_at + delay,
                            elapsed_ms=rng.choice([None, 0, 20, 300]),
                            http_status=rng.choice([None, 200, 429]),
                            error=rng.choice([None, "", "timed out", "HTTP 500"]),
                        )
                    )
    return _with_ids(rng, "download_id", rows)


def _generate_etag(rng: Random, content: bytes) -> str:
    digest = md5(content)
    multipart_etags = (
        f'"{multipart(content, part_size)}"'
        for part_size in (1024, 25_600, 8 * 1024 * 1024)
    )
    return _choose_with_bias(
        rng,
        f'"{digest}"',
        digest,
        f"<{digest}>",
        f'"{digest.upper()}"',
        "",
        '"',
        *multipart_etags,
        share=0.6,
    )


def _generate_objects(
    rng: Random, catalog: list[Row], downloads: list[Row]
) -> list[Row]:
    buckets = {row["dataset_name"]: row["bucket"] for row in catalog}
    contents = {
        ("main", key): rng.choice(MALFORMED_FILES)
        for key in (
            "a/dataset/",
            "bundle.bin",
            "/dataset/x.CSV",
            "a/dataset/b/dataset/c.csv",
        )
    }
    contents |= {
        ("side", f"broken/{i}.csv"): content
        for i, content in enumerate(MALFORMED_FILES)
    }
    for row in downloads:
        if row["content"] is not None and rng.random() < 0.4:
            file_name = (
                f"{row['asset_name']}.csv".split("/", 1)[-1].replace(" ", "_").lower()
            )
            bucket = buckets.get(row["dataset_name"]) or "main"
            contents[bucket, f"{row['dataset_name']}/dataset/{file_name}"] = row[
                "content"
            ]
    return [
        stored(
            key,
            _choose_with_bias(rng, content, b"", content[:-1], share=0.85),
            bucket=bucket,
            etag=_generate_etag(rng, content),
            size=len(content),
        )
        for (bucket, key), content in contents.items()
    ]


def _generate_revisions(rng: Random) -> list[Row]:
    return [
        revision(
            f"{rng.choice('rR😀￮')}{i}",
            rng.choice([*DATASETS[:15], "not in the catalog"]),
            created_at=at(rng.choice(WEEKS), rng.choice([*SECONDS, 58_499, 58_500])),
            product_id=_choose_with_bias(
                rng, rng.choice(PRODUCTS), None, "", share=0.9
            ),
            comment=rng.choice([None, "by hand"]),
            finalized=_choose_with_bias(rng, True, False, None, share=0.65),
        )
        for i in range(120)
    ]


def _generate_imports(
    rng: Random, revisions: list[Row], objects: list[Row]
) -> tuple[list[Row], list[Row]]:
    jobs, revision_assets = [], {}
    for rev in [*revisions, revision("unknown", "a")]:
        dataset_objects = [
            row
            for row in objects
            if row["object_key"].startswith(rev["dataset_name"] + "/")
        ] or objects[:2]
        missing_objects = [
            stored(
                f"lost/{i}",
                b"%d" % rng.randrange(2),
                bucket=rng.choice(["main", "side"]),
            )
            for i in range(3)
        ]
        for _ in range(_choose_with_bias(rng, 1, 0, 2, 3, 14, share=0.6)):
            batch = rng.choices(
                _choose_with_bias(rng, dataset_objects, missing_objects, share=0.7),
                k=rng.randint(0, 3),
            )
            entries = [
                {"bucket": row["bucket"], "object_key": row["object_key"]}
                for row in batch
            ]
            jobs.append(
                {
                    "job_id": f"{rng.choice('jJ😀￮')}{len(jobs)}",
                    "revision_id": rev["revision_id"],
                    "started_at": rev["created_at"]
                    + timedelta(seconds=rng.choice(SECONDS[:6])),
                    "assets": entries
                    + _choose_with_bias(
                        rng, [], [None], [{"bucket": "main"}], [{"object_key": "x"}]
                    ),
                }
            )
            for row in _choose_with_bias(
                rng, batch, batch[1:], [*batch, missing_objects[0]]
            ):
                revision_assets[
                    rev["revision_id"], row["bucket"], row["object_key"]
                ] = {
                    **row,
                    "revision_id": rev["revision_id"],
                    "etag": _choose_with_bias(rng, row["etag"], '"other"', '"OTHER"'),
                }
    return jobs, list(revision_assets.values())


def _generate_events(rng: Random, jobs: list[Row]) -> list[Row]:
    messages = [
        None,
        "",
        ": none",
        " denied : x",
        "DENIED",
        "\tdenied",
        "délai: a: b",
        "unknown",
    ]
    return [
        {
            "job_id": job["job_id"],
            "seq": seq,
            "observed_at": job["started_at"]
            + timedelta(seconds=rng.choice([-1, *SECONDS])),
            "state": _choose_with_bias(
                rng, "COMPLETED", "ERROR", "WAITING", "completed", None, share=0.45
            ),
            "errors": _choose_with_bias(
                rng, rng.choices(messages, k=rng.randint(0, 3)), None
            ),
        }
        for job in [*jobs, {"job_id": "unknown", "started_at": at(7)}]
        for seq in rng.sample(range(9), rng.randint(0, 4))
    ]


def _generate_change_sets(rng: Random, revisions: list[Row]) -> list[Row]:
    rows = []
    for rev in rng.choices([*revisions, revision("unknown", "a")], k=300):
        arn = rev["revision_arn"]
        valid_details = {
            "DataSetArn": arn.rpartition("/revisions/")[0],
            "RevisionArns": [arn],
        }
        valid_json = json.dumps(valid_details)
        overrides = [
            {"DataSetArn": 1},
            {"DataSetArn": None},
            {"DataSetArn": "arn"},
            {"RevisionArns": arn},
            {"RevisionArns": []},
            {"RevisionArns": [arn, arn]},
            {"RevisionArns": [[arn]]},
            {"RevisionArns": [None]},
            {"RevisionArns": [arn, None]},
            {"More": {"x": [1]}},
        ]
        json_variants = [
            None,
            "",
            "null",
            valid_json[:-1],
            valid_json + "}",
            valid_json + " x",
            valid_json + valid_json,
            valid_json + ',"x":1',
            f"[{valid_json}]",
            f" {valid_json}\n",
            valid_json.replace('"', "'"),
            valid_json.lower(),
            *(json.dumps({**valid_details, **override}) for override in overrides),
        ]
        delays = [-0.5, -3000.5, 700_000, *SECONDS]
        rows.append(
            {
                "revision_id": rev["revision_id"],
                "change_set_id": rng.choice([None, "", "c1", "c2", "c3", " "]),
                "requested_at": rev["created_at"]
                + timedelta(seconds=rng.choice(delays)),
                "change_type": _choose_with_bias(
                    rng, "AddRevisions", None, "addrevisions", share=0.93
                ),
                "entity_identifier": _choose_with_bias(
                    rng, f"{rev['product_id']}@1", None, "q@1", share=0.93
                ),
                "entity_type": _choose_with_bias(
                    rng, "Product", None, "Offer", share=0.93
                ),
                "details": _choose_with_bias(
                    rng, valid_json, *json_variants, share=0.4
                ),
            }
        )
    return rows


def _generate_history(rng: Random) -> list[Row]:
    release_dates = [
        date(2004, 1, 1),
        date(2005, 2, 15),
        date(2005, 2, 16),
        date(2023, 6, 30),
        date(2023, 7, 1),
    ]
    value_pools = [
        ["5"],
        ["0"],
        ["0", "1"],
        ["1", "1.0001", "1.0003"],
        ["-3", "0", "2.5", "7"],
        ["99999999999999.9999", "-99999999999999.9999"],
    ]
    rows = []
    for series_index in range(12):
        values = [
            Decimal(text) for text in value_pools[series_index % len(value_pools)]
        ]
        clean_rate = 1 if series_index < len(value_pools) else 0.9
        for month in range(rng.choice([3, 14, 40, 60])):
            month_start = date(2018 + month // 12, month % 12 + 1, 1)
            rows += [
                {
                    "dataset_name": _choose_with_bias(
                        rng, "ab"[series_index % 2], "c", share=clean_rate
                    ),
                    "series_id": f"S{series_index}",
                    "released_on": rng.choice(release_dates),
                    "obs_date": _choose_with_bias(
                        rng,
                        month_start,
                        None,
                        month_start.replace(day=28),
                        share=clean_rate,
                    ),
                    "value": _choose_with_bias(
                        rng, rng.choice(values), None, Decimal(5000), share=clean_rate
                    ),
                    "corrupt_record": _choose_with_bias(
                        rng, None, "", "x,y", share=clean_rate
                    ),
                }
                for _ in range(rng.randint(1, 3))
            ]
    return _with_ids(rng, "obs_id", rows + _make_borderline_series())


def _make_borderline_series() -> list[Row]:
    """Build a series whose changes have a median absolute deviation (MAD) of 1, with jumps at and just above 8 MADs."""
    changes = map(Decimal, ["-1", "1"] * 6 + ["0", "8", "-8", "8.0001", "-8.0001"])
    return [
        {
            "dataset_name": "a",
            "series_id": "borderline",
            "released_on": date(2023, 6, 30),
            "obs_date": date(2018 + month // 12, month % 12 + 1, 1),
            "value": value,
        }
        for month, value in enumerate(
            accumulate(changes, initial=Decimal("99999999999000.0001"))
        )
    ]
