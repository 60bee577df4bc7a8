"""HTTP client for the price feed. Each scheme's response is landed as is and validated by a separate job."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from fundloom.functions.arrow import pickle_by_value
from fundloom.sources.streams import STREAM_SCHEMAS


def land_payloads(
    schemes: DataFrame, url: str, path: str, connections: int = 8, timeout: float = 15.0
) -> None:
    """Fetch `url` once per scheme code, substituting `{code}`, and append the responses to the table at `path`.

    The codes are split into `connections` partitions, which limits the load on the feed. Failed requests are also
    recorded, with their HTTP status or null, and do not affect other requests.
    """
    codes_df = (
        schemes.select("scheme_code").distinct().repartition(connections, "scheme_code")
    )
    responses_df = codes_df.mapInArrow(
        partial(pickle_by_value(_fetch_batches), url, timeout),
        STREAM_SCHEMAS["nav_payloads"],
    )
    responses_df.write.mode("append").parquet(path)


def fetch(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Return the HTTP status and response body for `url`, or (None, None) if no response is received."""
    try:
        with request.urlopen(url, timeout=timeout) as response:
            return response.status or 200, response.read().decode("utf-8", "replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


def _fetch_batches(
    url: str, timeout: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for code in batch["scheme_code"].drop_null().to_pylist():
            status, body = fetch(url.replace("{code}", quote(code, safe="")), timeout)
            yield pa.record_batch(
                {
                    "fetch_id": pa.array([uuid.uuid4().int % (1 << 62)], pa.int64()),
                    "scheme_code": pa.array([code], pa.string()),
                    "fetched_at": pa.array([datetime.now(UTC)], pa.timestamp("us")),
                    "http_status": pa.array([status], pa.int32()),
                    "body": pa.array([body], pa.string()),
                }
            )
