"""Asking the publisher for documents, from many tasks at once."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

_RESPONSE_BATCH_SIZE = 64
_REQUEST_SCHEMA = "fetch_id bigint, board_id bigint, rate_date date"
_RESPONSE_SCHEMA = pa.schema(
    [("fetched_ms", pa.int64()), ("http_status", pa.int32()), ("payload", pa.binary())]
)


@dataclass(frozen=True)
class Publisher:
    """Where documents come from, and how hard the publisher may be pressed.

    `url_template` is filled with `{board_id}` and `{date_req}`, the day as dd/MM/yyyy. At most
    `tasks * connections_per_task` requests are open at a time. `opener` can add proxies or credentials.
    """

    url_template: str
    timeout_seconds: float = 30.0
    retries: int = 1
    pause_seconds: float = 2.0
    tasks: int = 8
    connections_per_task: int = 4
    opener: Callable = urlopen

    def fetch(self, requests: DataFrame) -> DataFrame:
        """One fetch row per requested (fetch_id, board_id, rate_date), with the outcome of its last try.

        A failed request is a row too, with a null status if nothing came back. Every action on the result
        asks again, so write it before using it.
        """
        spread = requests.select("fetch_id", "board_id", "rate_date").repartition(
            self.tasks, "fetch_id"
        )
        answers = spread.mapInArrow(
            self._answer_all,
            f"{_REQUEST_SCHEMA}, fetched_ms bigint, http_status int, payload binary",
        )
        return answers.selectExpr(
            "fetch_id",
            "board_id",
            "rate_date",
            "timestamp_millis(fetched_ms) AS fetched_at",
            "http_status",
            "payload",
        )

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.connections_per_task) as pool:
            starts = (
                (requests, start)
                for requests in batches
                for start in range(0, len(requests), _RESPONSE_BATCH_SIZE)
            )
            for batch in (
                requests.slice(start, _RESPONSE_BATCH_SIZE)
                for requests, start in starts
            ):
                answers = pa.RecordBatch.from_pylist(
                    list(pool.map(self._answer, batch.to_pylist())), _RESPONSE_SCHEMA
                )
                yield pa.record_batch(
                    batch.columns + answers.columns,
                    batch.column_names + answers.column_names,
                )

    def _answer(self, request: dict) -> dict:
        url = self.url_template.format(
            board_id=request["board_id"], date_req=f"{request['rate_date']:%d/%m/%Y}"
        )
        status, payload = self._ask(url)
        for _ in range(self.retries):
            if status in range(200, 300):
                break
            time.sleep(self.pause_seconds)
            status, payload = self._ask(url)
        return {
            "fetched_ms": time.time_ns() // 1_000_000,
            "http_status": status,
            "payload": payload,
        }

    def _ask(self, url: str) -> tuple[int | None, bytes | None]:
        try:
            with self.opener(url, timeout=self.timeout_seconds) as response:
                # Answers from a file: mirror have no status of their own.
                return response.status or 200, response.read()
        except HTTPError as refusal:
            return refusal.code, None
        except (OSError, HTTPException):
            return None, None
