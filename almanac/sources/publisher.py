"""Client for the service that attaches revisions to products, and the Spark tasks that call it.

A request is a row with ``client_token``, ``change_type``, ``entity_identifier``, ``entity_type`` and ``details``. Each
response is cached in a file as soon as it arrives, so a retried task or a restarted run doesn't resend the request. A
task can still fail before the response is cached, or the response may never arrive. In those cases the request is
resent with the same idempotency token, which the service must use to deduplicate requests it has already accepted.
"""

from __future__ import annotations

import json
import pkgutil
import sys
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.sources.folders import Folder, Record, for_each, hashed_path, open_folder

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Publisher = Callable[[Record], str | None]
"""Sends one request and returns its change set ID, or None if it was rejected. Raises if the outcome is unknown."""

PUBLISHER_SETTING = "spark.almanac.publisher"
CONNECTIONS_SETTING = "spark.almanac.publisherConnections"
DEFAULT_CONNECTIONS = 8
# Client errors returned before the idempotency token is checked, so an earlier attempt may still have been accepted.
_INCONCLUSIVE_STATUSES = (
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.FORBIDDEN,
    HTTPStatus.PROXY_AUTHENTICATION_REQUIRED,
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.MISDIRECTED_REQUEST,
    HTTPStatus.TOO_EARLY,
    HTTPStatus.TOO_MANY_REQUESTS,
)


@dataclass(frozen=True)
class HttpPublisher:
    """Posts each request as JSON. A 4xx status counts as a rejection unless it is in ``_INCONCLUSIVE_STATUSES``.

    After a server error, throttling or an authentication failure, the outcome is unknown and the request keeps its
    idempotency token.
    """

    url: str
    timeout_seconds: float = 60.0

    def __call__(self, request: Record) -> str | None:
        entity = {
            "Identifier": request["entity_identifier"],
            "Type": request["entity_type"],
        }
        change = {
            "ChangeType": request["change_type"],
            "Entity": entity,
            "Details": request["details"],
        }
        body = json.dumps(
            {"ClientRequestToken": request["client_token"], "ChangeSet": [change]}
        ).encode()
        http_request = Request(self.url, body, {"Content-Type": "application/json"})
        try:
            with urlopen(http_request, timeout=self.timeout_seconds) as response:
                return json.load(response).get("ChangeSetId")
        except HTTPError as error:
            if error.code // 100 == 4 and error.code not in _INCONCLUSIVE_STATUSES:
                return None
            raise


def get_configured_publisher(spark: SparkSession) -> Publisher | None:
    """Return the publisher set in the Spark config as a URL or ``module:function``, or None if it is unset."""
    if not (name := spark.conf.get(PUBLISHER_SETTING, None)):
        return None
    return (
        HttpPublisher(name)
        if name.startswith(("http://", "https://"))
        else pkgutil.resolve_name(name)
    )


def send_requests(
    requests: DataFrame, publisher: Publisher, cache_dir: str
) -> DataFrame:
    """Send each request and add ``requested_at`` and ``change_set_id``, or ``error`` if the outcome is unknown.

    The cached response is reused if the revision was ever accepted, or was already sent under the same ``run_no``.
    """
    response_cache = open_folder(cache_dir)
    n_connections = int(
        requests.sparkSession.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS))
    )
    result_schema = "sent_at bigint, change_set_id string, error string"
    sent = for_each(
        requests.repartition(n_connections, "revision_id"),
        partial(_send_request, publisher, response_cache),
        result_schema,
    )
    return sent.withColumn("requested_at", F.timestamp_micros("sent_at")).drop(
        "sent_at"
    )


def _send_request(publisher: Publisher, answers: Folder, request: Record) -> Record:
    cache_path = hashed_path(request["revision_id"])
    cached = json.loads(answers.get(cache_path)) if answers.has(cache_path) else {}
    if cached.get("change_set_id") or cached.get("run_no") == request["run_no"]:
        return cached
    result = {"run_no": request["run_no"], "sent_at": time.time_ns() // 1000}
    try:
        result["change_set_id"] = str(publisher(request) or "") or None
    except Exception as error:
        result["error"] = str(error) or type(error).__name__
    answers.put(cache_path, json.dumps(result).encode())
    return result
