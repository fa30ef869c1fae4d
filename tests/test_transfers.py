"""Tests for multipart file downloads and uploads, using fake hosts."""

import sys
import tracemalloc
from collections import Counter
from contextlib import nullcontext
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from almanac.plans.transfers import TRANSFER_RECEIPTS, transfer_large_files
from almanac.sources import web
from almanac.sources.folders import open_folder
from almanac.sources.object_store import ANNOUNCED_UPLOADS
from almanac.sources.parts import PartStore
from almanac.sources.warehouse import Warehouse
from almanac.sources.web import RangeResponse, FetchPolicy, UrlRangeOpener
from tests.support import (
    make_dataset,
    read_all_files,
    make_input_df,
    md5,
    multipart,
    collect_sorted_rows,
    crash_before_write,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLICY = FetchPolicy(pause_seconds=0, host_connections=1, connections=1)


class Killed(BaseException):
    """Aborts the whole Spark task instead of failing a single fetch attempt."""


@dataclass
class FakeRangeHost:
    """Serves and logs range requests. Each file is either bytes or a callable that takes its prior request count."""

    log: Path
    files: dict

    def __call__(self, request, attempt, timeout):
        name = request["url"].rpartition("/")[2]
        content = self.files[name]
        if callable(content):
            content = content(
                sum(
                    count
                    for (requested_name, _), count in self.requests().items()
                    if requested_name == name
                )
            )
        with self.log.open("a") as log_file:
            log_file.write(f"{name} {request['part_no']}\n")
        if content is None:
            raise OSError("made-up failure")
        if name.startswith("whole"):
            return nullcontext(RangeResponse(BytesIO(content).read))
        part = content[request["first_byte"] : request["last_byte"] + 1]
        return nullcontext(
            RangeResponse(BytesIO(part).read, len(content), content.hex())
        )

    def requests(self):
        return Counter(
            tuple(line.split()) for line in self.log.read_text().splitlines()
        )


@pytest.fixture
def host(tmp_path):
    (tmp_path / "requests").touch()
    return FakeRangeHost(tmp_path / "requests", {})


@pytest.fixture
def transfer(spark, root, host):
    """Return a function that transfers one asset per host file, plus any aliases of those files, in 4-byte parts."""

    def run(run_id=None, policy=POLICY, **aliases):
        asset_files = {**{name: name for name in host.files}, **aliases}.items()
        rows = [
            dict(source_id=1, dataset_name="a", asset_name=name, url=f"x://h/{file}")
            for name, file in asset_files
        ]
        catalog_df = make_input_df(spark, "dataset_catalog", [make_dataset("a")])
        sources_df = make_input_df(spark, "asset_sources", rows)
        return transfer_large_files(
            Warehouse(spark, root, run_id), catalog_df, sources_df, 4, host, policy
        )

    return run


def read_stored_files(root):
    return {
        Path(key).stem: content
        for key, content in read_all_files(Path(root, "store")).items()
    }


def test_restart_fetches_only_missing_parts_and_records_upload_before_writing(
    spark, root, host, transfer
):
    content = bytes(range(40))

    def crash_after_six_requests(n_requests):
        if n_requests >= 6:
            raise Killed
        return content

    host.files.update(large=crash_after_six_requests)
    with pytest.raises(PythonException, match="Killed"):
        transfer("stopped")
    host.files.update(large=content)
    crash_before_write("object_writes", lambda: transfer("stopped"))
    assert read_stored_files(root) == {} and collect_sorted_rows(
        Warehouse(spark, root).read(ANNOUNCED_UPLOADS), "dataset_name"
    ) == [("a",)]
    transfer("stopped")
    assert (
        read_stored_files(root) == {"large": content}
        and list(host.requests().values()) == [1] * 10
    )


def test_versions_are_never_mixed_and_failed_transfer_keeps_existing_object(
    spark, root, host, transfer
):
    host.files.update(dict.fromkeys(["broken", "restless"], b"old"))
    transfer()
    host.log.write_text("")
    Path(root, "store/main/a/dataset/blocked.csv").mkdir()
    host.files.update(
        blocked=b"123456789",
        broken=lambda n_requests: None if n_requests else b"123456789",
        flaky=lambda n_requests: b"123456789" if n_requests % 2 else None,
        replaced=lambda n_requests: b"AAAAAAAAA" if n_requests < 2 else b"BBBBBBBBB",
        restless=lambda n_requests: b"%09d" % n_requests,
    )
    transfer("second", FetchPolicy(attempts=2, pause_seconds=0, host_connections=1))
    assert collect_sorted_rows(
        Warehouse(spark, root, "second").written(TRANSFER_RECEIPTS),
        "asset_name",
        "action",
        "error",
    ) == [
        ("blocked", "store_failed", "write_failed: Is a directory"),
        ("broken", "fetch_failed", "made-up failure"),
        ("flaky", "uploaded", None),
        ("replaced", "uploaded", None),
        ("restless", "fetch_failed", "the source changed during the transfer"),
    ]
    assert read_stored_files(root) == {
        "broken": b"old",
        "flaky": b"123456789",
        "replaced": b"BBBBBBBBB",
        "restless": b"old",
    }
    assert read_all_files(Path(root, "staging")) == {}


def test_remaining_parts_are_skipped_after_a_part_fails(root, host, transfer):
    host.files.update(
        dead=lambda n_requests: None if n_requests else b"A" * 200,
        replaced=lambda n_requests: b"B" * 200 if n_requests else b"A" * 200,
    )
    assert collect_sorted_rows(transfer(), "asset_name", "action") == [
        ("dead", "fetch_failed"),
        ("replaced", "uploaded"),
    ]
    assert Counter(name for name, _ in host.requests().elements()) == {
        "dead": 1 + POLICY.attempts,
        "replaced": 2 + 50,
    }
    assert (
        read_stored_files(root) == {"replaced": b"B" * 200}
        and read_all_files(Path(root, "staging")) == {}
    )


def test_small_parts_share_staging_files_and_are_not_refetched_on_task_retry(
    root, host, transfer, tmp_path
):
    content = bytes(range(200))
    crash_marker = tmp_path / "died"

    def crash_once(n_requests):
        if n_requests == 20 and not crash_marker.exists():
            crash_marker.touch()
            raise Killed
        return content

    small_files = {f"small{number}": b"%06d" % number for number in range(30)}
    host.files.update(small_files, long=crash_once)
    crash_before_write("object_writes", lambda: transfer("r"))
    assert crash_marker.exists() and len(read_all_files(Path(root, "staging"))) < 10
    transfer("r")
    assert (
        read_stored_files(root) == {**small_files, "long": content}
        and list(host.requests().values()) == [1] * 110
    )


def test_large_parts_are_staged_separately_and_survive_a_restart(spark, root, host):
    host.files.update(
        ranged=bytes(range(256)) * 1100, whole=bytes(range(251)) * 1100, small=b"1"
    )
    rows = [
        dict(source_id=1, dataset_name="a", asset_name=name, url=f"x://h/{name}")
        for name in host.files
    ]
    input_dfs = make_input_df(
        spark, "dataset_catalog", [make_dataset("a")]
    ), make_input_df(spark, "asset_sources", rows)

    def run_transfer():
        return transfer_large_files(
            Warehouse(spark, root, "r"), *input_dfs, 2**17, host, POLICY
        )

    crash_before_write("fetched_files", run_transfer)
    assert dict(
        collect_sorted_rows(run_transfer(), "asset_name", "multipart_etag")
    ) == {name: multipart(content, 2**17) for name, content in host.files.items()}
    assert (
        read_stored_files(root) == host.files
        and read_all_files(Path(root, "staging")) == {}
    )
    assert list(host.requests().values()) == [1] * 5


def test_memory_usage_does_not_grow_with_file_size(tmp_path):
    part_size = 2**18
    source_path = tmp_path / "source"
    source_path.write_bytes(bytes(200 * part_size))
    part_store = PartStore(
        open_folder(str(tmp_path / "parts")),
        part_size,
        UrlRangeOpener(("file",)),
        POLICY,
    )
    tracemalloc.start()
    try:
        [fetched] = part_store.fetch_first(
            {"source": "s", "url": source_path.as_uri(), "part_no": 0, "beginning": 1}
        )
        assert (
            part_store.assemble(
                open_folder(str(tmp_path)), {**fetched, "_path": "copy"}
            )
            == {}
        )
        assert tracemalloc.get_traced_memory()[1] < 20 * part_size
    finally:
        tracemalloc.stop()
    assert (
        md5((tmp_path / "copy").read_bytes())
        == md5(source_path.read_bytes())
        == fetched["md5"]
    )


@pytest.mark.parametrize(
    ("status", "headers", "expected"),
    [
        (206, {"Content-Range": "bytes 0-3/5", "ETag": '"v"'}, (b"part", 5, '"v"')),
        (
            206,
            {"Content-Range": "bytes 0-3/5", "ETag": 'W/"v"', "Last-Modified": "then"},
            (b"part", 5, "then"),
        ),
        (206, {"Content-Range": "bytes 0-3/5"}, (b"whole", None, None)),
        (206, {"Content-Range": "bytes 0-3/*", "ETag": '"v"'}, (b"whole", None, None)),
        (416, {}, (b"whole", None, None)),
        (200, {"Content-Length": "9"}, "IncompleteRead"),
        (404, {}, "404"),
    ],
)
def test_range_response_requires_total_size_and_version(
    monkeypatch, status, headers, expected
):
    class FakeResponse(BytesIO):
        def __init__(self, body, status, headers):
            super().__init__(body)
            self.status, self.headers = status, headers

    def fake_urlopen(request, timeout):
        if request.get_header("Range") != "bytes=0-3":
            return FakeResponse(b"whole", 200, {})
        if status >= 400:
            raise HTTPError(request.full_url, status, "made up", None, None)
        return FakeResponse(b"part", status, headers)

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    with (
        (
            pytest.raises(Exception, match=expected)
            if isinstance(expected, str)
            else nullcontext()
        ),
        UrlRangeOpener()(
            {"url": "https://host.invalid/x", "first_byte": 0, "last_byte": 3}, 1, 5
        ) as response,
    ):
        assert (response.read(8), response.size, response.version) == expected
