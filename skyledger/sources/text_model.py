"""Rate-limited calls to a remote text model from Spark tasks.

Requests are sent in rounds (waves), each split across a few partitions (lanes) that share a staggered schedule.
A lane only sends and logs requests, stopping at its first error or unusable response. Retry, backoff and
abort decisions are made between waves from the ordered call history, so they do not depend on cluster size.
"""

from __future__ import annotations

import json
import math
import os
import sys
import time
import urllib.error
import urllib.request
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import islice
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.tables import SCHEMAS, create_literal_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These low bits of a call ID hold its index within the wave (``turn``); the higher bits hold the wave number.
TURN_BITS = 24
# Maximum growth factor for the wave size after a fully successful wave.
_RAMP_UP_FACTOR = 10
# Maximum number of call records in each Arrow batch that a lane returns to Spark.
_CALLS_PER_BATCH = 100


class TextModel(Protocol):
    """A picklable callable that responds to a prompt with JSON matching the given JSON Schema, or raises on failure."""

    name: str

    def __call__(self, prompt: str, schema: Mapping) -> str: ...


@dataclass(frozen=True)
class ChatEndpoint:
    """A client for a model served through a chat-completions HTTP API.

    The API key is read from the executor environment, keeping it out of query plans, logs and configuration.
    Every request constrains the response to its schema. ``request_options`` are merged into the body
    and can override ``response_format`` for providers that use a different syntax.
    """

    name: str
    url: str
    key_variable: str = "TEXT_MODEL_API_KEY"
    timeout_seconds: float = 120
    request_options: Mapping[str, object] = field(default_factory=dict)

    def __call__(self, prompt: str, schema: Mapping) -> str:
        body = {
            "response_format": {
                "type": "json_schema",
                "json_schema": {"name": "answer", "schema": schema},
            },
            **self.request_options,
            "model": self.name,
            "messages": [{"role": "user", "content": prompt}],
        }
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(self.key_variable):
            headers["Authorization"] = f"Bearer {api_key}"
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as error:
            raise RuntimeError(f"{error.code} {error.reason}") from error


@dataclass(frozen=True)
class CallPolicy:
    """Rate limit, concurrency and retry settings for model calls.

    Requests start at least ``pause_seconds`` apart. Unless ``lanes`` is set, concurrency is sized to
    sustain that rate at a latency of ``answer_seconds``, up to ``max_lanes``. A failure triggers a
    backoff of ``retry_seconds``. The job stops sending when a request has failed ``max_attempts``
    times, or after ``max_stalls`` consecutive unusable responses. Calls are logged after
    ``wave_seconds`` or ``wave_size`` requests, which bounds the work lost to an interruption.
    """

    pause_seconds: float = 5
    retry_seconds: float = 30
    max_attempts: int = 5
    max_stalls: int = 3
    answer_seconds: float = 15
    lanes: int | None = None
    max_lanes: int = 8
    wave_seconds: float = 300
    wave_size: int = 10_000

    def lane_count(self) -> int:
        """Return the maximum number of concurrent requests."""
        required_lanes = (
            math.ceil(self.answer_seconds / self.pause_seconds)
            if self.pause_seconds
            else self.max_lanes
        )
        return self.lanes or max(1, min(required_lanes, self.max_lanes))


class Throttle:
    """Track rate limit and retry state. The wave size starts at one and resets after any unsuccessful call."""

    def __init__(self, policy: CallPolicy) -> None:
        self.policy = policy
        self.wave_size = 1
        self.not_before = 0.0
        self._stalls = 0
        self._failures: Counter[int] = Counter()

    def record(self, calls: Sequence[Row]) -> None:
        """Update the throttle state from a wave's (started, batch_id, outcome) rows."""
        policy = self.policy
        for start_time, batch_id, outcome in sorted(calls):
            self.not_before = max(self.not_before, start_time + policy.pause_seconds)
            if outcome == "failed":
                self._failures[batch_id] += 1
                self.not_before = max(
                    self.not_before, time.time() + policy.retry_seconds
                )
            else:
                del self._failures[batch_id]
                self._stalls = self._stalls + 1 if outcome == "stalled" else 0
        all_succeeded = all(call.outcome == "ok" for call in calls)
        self.wave_size = (
            min(len(calls) * _RAMP_UP_FACTOR, policy.wave_size) if all_succeeded else 1
        )

    def gave_up(self) -> bool:
        """Return whether sending should stop because ``max_stalls`` or ``max_attempts`` was reached."""
        attempts = max(self._failures.values(), default=0)
        return (
            self._stalls >= self.policy.max_stalls
            or attempts >= self.policy.max_attempts
        )


def send_wave(
    requests_df: DataFrame,
    batch_ids: Sequence[int],
    model: TextModel,
    throttle: Throttle,
    schema: Mapping,
) -> DataFrame:
    """Lazily send the (batch_id, sent_keys, prompt) requests selected by ``batch_ids``, returning one row per call.

    Write the result before using it, since every evaluation resends the requests. In addition to the call log columns,
    rows have ``turn``, ``started``, ``batch_id`` and ``outcome``. Requests skipped after a lane stops produce no row.
    """
    policy = throttle.policy
    num_lanes = min(throttle.policy.lane_count(), len(batch_ids))
    wave_start = max(time.time(), throttle.not_before)
    log_fields = [
        log_field
        for log_field in StructType.fromDDL(SCHEMAS["narrative_calls"])
        if not log_field.name.endswith("_id")
    ]
    output_schema = StructType(
        [
            *log_fields,
            *StructType.fromDDL(
                "turn int, started double, batch_id long, outcome string"
            ),
        ]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        stopped = False
        for request in (
            request for batch in batches for request in batch.to_pylist() if not stopped
        ):
            _await_slot(
                wave_start + request["turn"] % num_lanes * policy.pause_seconds,
                num_lanes * policy.pause_seconds,
            )
            call = _call_model(model, request, schema)
            yield call
            stopped = (
                call["outcome"] != "ok"
                or time.time() >= wave_start + policy.wave_seconds
            )

    def run_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        calls = send_requests(batches)
        while call_batch := list(islice(calls, _CALLS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(call_batch, arrow_schema)

    batch_ids_df = create_literal_table(
        requests_df.sparkSession, [(list(batch_ids),)], "wave array<long>"
    )
    send_order_df = batch_ids_df.select(F.posexplode("wave").alias("turn", "batch_id"))
    selected_df = requests_df.where(
        F.col("batch_id").between(min(batch_ids), max(batch_ids))
    ).join(F.broadcast(send_order_df), "batch_id")
    partitioned_df = selected_df.repartitionById(num_lanes, F.col("turn") % num_lanes)
    return partitioned_df.sortWithinPartitions("turn").mapInArrow(
        run_lane, output_schema
    )


def _await_slot(first_slot: float, period: float) -> None:
    """Sleep until the next time slot in ``first_slot``, ``first_slot + period``, ..."""
    offset_seconds = first_slot - time.time()
    time.sleep(max(offset_seconds, offset_seconds % period if period else 0))


def _call_model(model: TextModel, request: dict, schema: Mapping) -> dict:
    start_time = time.time()
    called_at = datetime.fromtimestamp(start_time, UTC).replace(tzinfo=None)
    call = request | {
        "model_name": model.name,
        "started": start_time,
        "called_at": called_at,
    }
    try:
        response_text = model(request["prompt"], schema)
    except Exception as error:
        return call | {
            "error_text": str(error) or type(error).__name__,
            "outcome": "failed",
        }
    is_usable = _has_valid_item(
        response_text, request["sent_keys"], schema["items"]["required"]
    )
    return call | {
        "response_text": response_text,
        "outcome": "ok" if is_usable else "stalled",
    }


def _has_valid_item(
    response_text: str | None, sent_keys: list[dict], required_fields: Sequence[str]
) -> bool:
    try:
        items = json.loads(response_text or "")
    except (ValueError, RecursionError):
        return False
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return False
    return any(
        {name: item.get(name) for name in ("station_id", "obs_date")} in sent_keys
        and all(item.get(name) is not None for name in required_fields)
        for item in items
    )
