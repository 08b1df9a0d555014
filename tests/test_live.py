"""Tests for jobs that call a text model. The models, responses and API key below are fake."""

import io
import json
import sys
import time
import urllib.error
import urllib.request
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import Row

from skyledger.operators.prompts import RECORDS_HEADING
from skyledger.operators.responses import build_response_schema
from skyledger.plans import live, verification
from skyledger.sources.text_model import CallPolicy, ChatEndpoint, Throttle
from tests.builders import (
    ALDER,
    BIRCH,
    Stopped,
    make_item,
    make_reading,
    collect_sorted_rows,
    write_tables,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAYS = [date(2023, 1, 1) + timedelta(offset) for offset in range(10)]
NO_DELAY_POLICY = CallPolicy(pause_seconds=0, retry_seconds=0, lanes=1)


@dataclass
class ScriptedModel:
    """Fake model that steps through the response modes in `moods`, then repeats the last one.

    Calls are counted in the `tally` file so that the count is shared across Spark tasks.
    """

    moods: tuple[str, ...]
    tally: Path
    name: str = "scripted"

    def __call__(self, prompt: str, schema: dict) -> str:
        with self.tally.open("ab", buffering=0) as counter_file:
            counter_file.write(b".")
            mode = self.moods[min(counter_file.tell(), len(self.moods)) - 1]
        assert ("judgement" if mode == "judge" else "narrative") in schema["items"][
            "required"
        ]
        if mode == "fail":
            raise RuntimeError("429 no quota")
        records = json.loads(prompt.partition(RECORDS_HEADING)[2])
        tmax_error = 5 if mode == "wrong" else 0
        items = [
            make_item(
                record["station_id"],
                record["obs_date"],
                f"{record['tmax'] + tmax_error} celsius",
            )
            for record in records
        ]
        if mode == "judge":
            for item, record in zip(items, records, strict=True):
                is_faithful = item["narrative"] in record["narrative"]
                item.update(
                    judgement="faithful" if is_faithful else "unfaithful", reason="-"
                )
        unrequested_items = [make_item(BIRCH, "2023-01-01")]
        return json.dumps(
            {"stall": unrequested_items, "partial": items[:2] + unrequested_items}.get(
                mode, items
            )
        )


@pytest.fixture
def data(spark, tmp_path):
    readings = [make_reading(ALDER, day, "TMAX", day.day * 10) for day in DAYS]
    return write_tables(tmp_path / "data", observations=readings)


@pytest.fixture
def generate(spark, data, warehouse, tmp_path_factory):
    def run(*modes, policy=NO_DELAY_POLICY, batch_size=2):
        model = ScriptedModel(modes, tmp_path_factory.mktemp("model") / "calls")
        return live.generate_narratives_live(
            spark, data, model, warehouse.path, policy=policy, batch_size=batch_size
        )

    return run


def call_log(warehouse, table_name="narrative_calls"):
    return warehouse.table(table_name).read().orderBy("called_at").collect()


def assert_complete(narratives_df):
    assert collect_sorted_rows(narratives_df, "obs_date", "narrative") == [
        (day, f"{day.day}.0 celsius") for day in DAYS
    ]


def test_keys_without_valid_response_are_retried(generate, warehouse):
    assert_complete(
        generate(
            "partial",
            policy=replace(NO_DELAY_POLICY, lanes=2, wave_size=2),
            batch_size=3,
        )
    )
    calls = call_log(warehouse)
    assert len({call.call_id for call in calls}) == len(calls) == 6
    assert warehouse.table("rejected_items").read().count() == 6


def test_calls_are_rate_limited_and_failures_retried_with_backoff(generate, warehouse):
    assert_complete(
        generate(
            "fail",
            "good",
            policy=replace(NO_DELAY_POLICY, pause_seconds=0.2, retry_seconds=0.5),
            batch_size=5,
        )
    )
    failed_call, retry_call, next_call = call_log(warehouse)
    assert (failed_call.error_text, failed_call.sent_keys) == (
        "429 no quota",
        retry_call.sent_keys,
    )
    assert retry_call.called_at - failed_call.called_at >= timedelta(seconds=0.5)
    assert next_call.called_at - retry_call.called_at >= timedelta(seconds=0.2)


def test_run_aborts_after_three_consecutive_stalls_and_next_run_resumes(
    generate, warehouse
):
    with pytest.raises(live.ModelGaveUp):
        generate("good", "stall", "fail", "stall", "stall", "good")
    assert (len(call_log(warehouse)), warehouse.table("narratives").read().count()) == (
        5,
        2,
    )
    assert_complete(generate("good"))
    assert len(call_log(warehouse)) == 9


def get_call_intervals(calls):
    return [
        (later.called_at - earlier.called_at).total_seconds()
        for earlier, later in pairwise(calls)
    ]


def test_stalled_model_gets_three_rate_limited_calls_at_default_concurrency(
    generate, warehouse
):
    with pytest.raises(live.ModelGaveUp):
        generate("stall", policy=CallPolicy(pause_seconds=0.6), batch_size=1)
    assert (
        len(intervals := get_call_intervals(call_log(warehouse))) == 2
        and min(intervals) >= 0.6
    )


def test_concurrency_scales_with_rate_limit_and_calls_are_staggered(
    generate, warehouse
):
    assert [
        CallPolicy(pause_seconds=pause).lane_count() for pause in (60, 5, 0.01, 0)
    ] == [1, 3, 8, 8]
    assert_complete(
        generate(
            "good",
            policy=CallPolicy(pause_seconds=0.3, answer_seconds=0.8),
            batch_size=1,
        )
    )
    assert min(get_call_intervals(call_log(warehouse))) > 0.15


def test_retry_backoff_is_never_shorter_than_call_interval():
    throttle = Throttle(CallPolicy(pause_seconds=60, retry_seconds=30))
    now = time.time()
    throttle.record([Row(started=now, batch_id=0, outcome="failed")])
    assert (throttle.not_before, throttle.wave_size) == (now + 60, 1)


def test_interruption_loses_at_most_one_short_round_of_calls(
    spark, data, tmp_path, warehouse, stop_at
):
    model = ScriptedModel(("good",), tmp_path / "calls")
    policy = replace(NO_DELAY_POLICY, pause_seconds=0.5, wave_seconds=0.9)
    stop_at("narrative_calls", writes_before=1)
    with pytest.raises(Stopped):
        live.generate_narratives_live(
            spark, data, model, warehouse.path, policy=policy, batch_size=1
        )
    assert 1 <= len(model.tally.read_bytes()) - len(call_log(warehouse)) <= 3


def test_retries_stop_at_max_attempts(generate, warehouse):
    with pytest.raises(live.ModelGaveUp):
        generate("fail")
    assert len(call_log(warehouse)) == NO_DELAY_POLICY.max_attempts


def test_logged_responses_are_replayed_after_interruption_without_new_calls(
    generate, warehouse, stop_at
):
    stop_at("narratives", writes_before=1)
    with pytest.raises(Stopped):
        generate("good")
    assert_complete(generate("fail"))
    assert len(call_log(warehouse)) == 5


def test_requeued_narratives_are_regenerated_not_replayed_from_log(
    spark, data, generate, warehouse
):
    generate("wrong")
    assert verification.requeue_bad_narratives(
        spark, data, warehouse.path
    ).count() == len(DAYS)
    assert_complete(generate("good"))


def test_narrative_is_rejudged_only_when_text_changes(spark, tmp_path, warehouse):
    def run_judge(dir_name, *texts):
        narratives = [
            (ALDER, day, text, None, datetime(2024, 5, 1))
            for day, text in zip(DAYS, texts)
        ]
        readings = [make_reading(ALDER, day, "TMAX", 10) for day in DAYS[:2]]
        data_dir = write_tables(
            tmp_path / dir_name, observations=readings, narratives=narratives
        )
        judgements_df = live.judge_narratives(
            spark,
            data_dir,
            ScriptedModel(("judge",), tmp_path / "calls"),
            warehouse.path,
            policy=NO_DELAY_POLICY,
        )
        return [
            judgement
            for _, judgement in collect_sorted_rows(
                judgements_df, "obs_date", "judgement"
            )
        ]

    assert run_judge("first", "1.0 celsius", "2.0 celsius", "?") == [
        "faithful",
        "unfaithful",
        "no_source",
    ]
    assert run_judge("second", "1.0 celsius", "Just 1.0 celsius", "?") == [
        "faithful",
        "faithful",
        "no_source",
    ]
    assert [len(call.sent_keys) for call in call_log(warehouse, "judge_calls")] == [
        2,
        1,
    ]


def test_endpoint_posts_prompt_with_api_key_from_environment(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "Bearer not-a-real-key"
        messages = [{"role": "user", "content": "Hello"}]
        response_format = {
            "type": "json_schema",
            "json_schema": {"name": "answer", "schema": build_response_schema()},
        }
        payload = json.loads(request.data)
        assert payload == {
            "model": "small",
            "messages": messages,
            "temperature": 0,
            "response_format": response_format,
        }
        return io.StringIO('{"choices": [{"message": {"content": "[]"}}]}')

    monkeypatch.setenv("TEXT_MODEL_API_KEY", "not-a-real-key")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    endpoint = ChatEndpoint(
        "small", "https://model.example/chat", request_options={"temperature": 0}
    )
    assert endpoint("Hello", build_response_schema()) == "[]"


def test_endpoint_error_message_starts_with_http_status(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 429, "Too Many Requests", None, None
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    with pytest.raises(RuntimeError, match="^429"):
        ChatEndpoint("small", "https://model.example/chat")(
            "Hello", build_response_schema()
        )
