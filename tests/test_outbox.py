"""Tests for publishing through a fake service that rejects requests, times out or drops responses."""

import json
import sys
from collections import defaultdict
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle
from almanac.plans.recovery import resume_refresh_job
from almanac.sources import publisher
from almanac.sources.publisher import (
    PUBLISHER_SETTING,
    HttpPublisher,
    get_configured_publisher,
)
from tests.support import (
    make_dataset,
    revision,
    collect_sorted_rows,
    settings,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FakePublisher:
    """Logs each request's client token to a per-dataset file and replays that dataset's scripted responses."""

    folder: Path
    scripts: dict[str, list[str]]

    def __call__(self, request):
        name = request["dataset_name"]
        with (self.folder / name).open("a") as log:
            log.write(request["client_token"] + "\n")
        action = dict(enumerate(self.scripts.get(name, ()), 1)).get(
            len(self.tokens(name)), "accept"
        )
        if action == "stay silent":
            raise TimeoutError
        return f"id of {name}" if action == "accept" else ""

    def tokens(self, name):
        return (
            (self.folder / name).read_text().split()
            if (self.folder / name).exists()
            else []
        )


@pytest.fixture
def service(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(
        globals(), "SERVICE", fake_publisher := FakePublisher(tmp_path, {})
    )
    with settings(spark, {PUBLISHER_SETTING: f"{__name__}:SERVICE"}):
        yield fake_publisher


def finalized(inputs, *names, **extra_tables):
    catalog = [make_dataset(name) for name in names]
    revisions = [revision(name, name) for name in names]
    return inputs([], dataset_catalog=catalog, revisions=revisions, **extra_tables)


def test_resume_reports_rejection_and_retries_on_next_run(spark, root, inputs, service):
    service.scripts.update(a=["refuse"])
    data_dir = finalized(inputs, "a")
    for outcome in ("publish_failed", "published"):
        assert collect_sorted_rows(
            resume_refresh_job(spark, data_dir, root), "outcome"
        ) == [(outcome,)]


def test_http_publisher_treats_only_client_errors_as_rejections(spark, monkeypatch):
    def fake_urlopen(http_request, timeout):
        body = json.loads(http_request.data)
        assert body["ChangeSet"] == [
            {
                "ChangeType": "Add",
                "Entity": {"Identifier": "p", "Type": "P"},
                "Details": "{}",
            }
        ]
        if (status := int(body["ClientRequestToken"])) != 200:
            raise HTTPError(http_request.full_url, status, "made up", None, None)
        return BytesIO(b'{"ChangeSetId": "c"}')

    monkeypatch.setattr(publisher, "urlopen", fake_urlopen)
    with settings(spark, {PUBLISHER_SETTING: "https://catalog.invalid/changes"}):
        publish = get_configured_publisher(spark)
    request = {
        "change_type": "Add",
        "entity_identifier": "p",
        "entity_type": "P",
        "details": "{}",
    }
    assert [
        publish({**request, "client_token": status}) for status in ("200", "409")
    ] == ["c", None]
    with pytest.raises(HTTPError):
        publish({**request, "client_token": "503"})


@pytest.mark.parametrize("status", [307, 401, 403, 408, 429])
def test_http_publisher_raises_on_redirect_auth_and_transient_errors(
    monkeypatch, status
):
    def fake_urlopen(http_request, timeout):
        raise HTTPError(http_request.full_url, status, "made up", None, None)

    monkeypatch.setattr(publisher, "urlopen", fake_urlopen)
    with pytest.raises(HTTPError):
        HttpPublisher("https://catalog.invalid/changes")(defaultdict(str))
