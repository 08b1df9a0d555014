"""Jobs that call a remote text model to generate narratives and to evaluate them.

Both jobs derive the pending rows from the stored table and send them in waves of requests. Each
wave's calls are logged before further processing, so an interruption loses at most the responses
of one short wave. Keys without a valid response stay pending and are retried on the next pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.keys import STATION_DAY_KEY
from skyledger.operators import backlog, prompts, responses, writing
from skyledger.operators.backlog import BATCH_SIZE
from skyledger.operators.merging import insert_missing_rows
from skyledger.operators.stations import with_expected_elements
from skyledger.plans import narration, verification
from skyledger.plans.layers import Layers
from skyledger.sources.inputs import Data
from skyledger.sources.tables import create_literal_table
from skyledger.sources.text_model import (
    TURN_BITS,
    CallPolicy,
    TextModel,
    Throttle,
    send_wave,
)
from skyledger.sources.warehouse import StoredTable, Warehouse
from skyledger.sources.workspace import materialize, scratch_copy
from skyledger.window import DEFAULT_WINDOW, DateWindow

JUDGEMENTS = ("faithful", "unfaithful")
_VERDICT_FIELDS = ("judgement", "reason")
_JUDGEMENT_KEY = [*STATION_DAY_KEY, "text_digest"]
_JUDGEMENT_SCHEMA = "station_id string, obs_date date, text_digest string, judgement string, reason string, judge_name string"


class ModelGaveUp(Exception):
    """Raised when the model repeatedly fails or returns no valid items. Responses received so far are stored."""


@dataclass(frozen=True)
class _ModelTask:
    """Defines a model job: its pending rows, request builder, response fields and result storage."""

    open_rows: Callable[[], DataFrame]
    requests_for: Callable[[DataFrame], DataFrame]
    content: tuple[str, ...]
    store: Callable[[DataFrame, int], object]
    results: StoredTable
    call_log: StoredTable


def generate_narratives_live(
    spark: SparkSession,
    data: Data,
    model: TextModel,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
    policy: CallPolicy = CallPolicy(),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Generate all pending narratives with a text model and return the stored ``narratives`` table."""
    layers = Layers(spark, data, window)
    days = materialize(layers.daily)
    return store_model_texts(
        layers, days, Warehouse(spark, warehouse_dir), model, policy, batch_size
    )


def store_model_texts(
    layers: Layers,
    days: DataFrame,
    warehouse: Warehouse,
    model: TextModel,
    policy: CallPolicy,
    batch_size: int,
) -> DataFrame:
    """Store a model-generated narrative for each pending row in ``days`` and return the narrative table."""
    table = narration.get_narrative_table(layers, warehouse)
    task = _ModelTask(
        open_rows=lambda: narration.days_to_narrate(layers, days, table.read()),
        requests_for=lambda df: narration.build_narrative_requests(
            layers, backlog.with_batches(df, batch_size)
        ),
        content=responses.NARRATIVE_FIELDS,
        store=lambda calls, last_wave: narration.store_responses(
            layers, days, calls, warehouse, last_wave
        ),
        results=table,
        call_log=warehouse.table("narrative_calls"),
    )
    _run_model_task(model, policy, task)
    return table.read()


def judge_narratives(
    spark: SparkSession,
    data: Data,
    model: TextModel | None = None,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
    policy: CallPolicy = CallPolicy(),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Evaluate each narrative's faithfulness to its daily row, including which metric each number is attributed to.

    A second text model evaluates each narrative once. If no model is given, the built-in number, metric and
    writing-rule checks are used, as recorded in ``judge_name``. A narrative with no daily row is labelled 'no_source'.
    """
    layers = Layers(spark, data, window)
    if model is None:
        return verification.judge_by_checks(layers, "narratives")
    warehouse = Warehouse(spark, warehouse_dir)
    narratives = layers.narratives.select(
        *STATION_DAY_KEY, "narrative", F.sha2("narrative", 256).alias("text_digest")
    )
    eval_inputs = materialize(
        with_expected_elements(
            layers.daily.join(narratives, STATION_DAY_KEY), layers.expected
        )
    )
    table = warehouse.table("narrative_judgements")
    if not table.exists():
        table.replace(create_literal_table(spark, [], _JUDGEMENT_SCHEMA))

    def get_pending_rows() -> DataFrame:
        return eval_inputs.join(table.read(), _JUDGEMENT_KEY, "left_anti")

    def build_judge_requests(df: DataFrame) -> DataFrame:
        batched = backlog.with_batches(df, batch_size)
        record = writing.record(layers.columns, "narrative")
        return prompts.build_requests(
            batched, record, layers.elements, prompts.JUDGING_RULES
        )

    def store_judgements(calls: DataFrame, last_wave: int) -> None:
        items = responses.parse_response_items(calls, _VERDICT_FIELDS).filter(
            F.col("judgement").isin(*JUDGEMENTS)
        )
        accepted_items = responses.get_accepted_daily_items(items).join(
            eval_inputs.select(*_JUDGEMENT_KEY), STATION_DAY_KEY
        )
        judgements = accepted_items.select(
            *_JUDGEMENT_KEY, *_VERDICT_FIELDS, F.col("model_name").alias("judge_name")
        )
        insert_missing_rows(table, judgements, _JUDGEMENT_KEY, last_wave)

    _run_model_task(
        model,
        policy,
        _ModelTask(
            get_pending_rows,
            build_judge_requests,
            _VERDICT_FIELDS,
            store_judgements,
            table,
            warehouse.table("judge_calls"),
        ),
    )
    results = narratives.select(*_JUDGEMENT_KEY).join(
        table.read(), _JUDGEMENT_KEY, "left"
    )
    return results.fillna({"judgement": "no_source"}).drop("text_digest")


def _run_model_task(model: TextModel, policy: CallPolicy, task: _ModelTask) -> None:
    """Send pending rows until none remain, raising if retries are exhausted or progress stalls."""
    _replay_logged_responses(task)
    throttle = Throttle(policy)
    run_id = task.call_log.last_batch() + 1
    prev_pending_count, stalled_passes = None, 0
    while pending_count := task.open_rows().count():
        stalled_passes = (
            stalled_passes + 1 if pending_count == prev_pending_count else 0
        )
        if stalled_passes >= policy.max_stalls:
            raise ModelGaveUp(
                f"{model.name} left {pending_count} records unanswered {stalled_passes} times"
            )
        prev_pending_count = pending_count
        requests = task.requests_for(task.open_rows()).select(
            "batch_id", "sent_keys", "prompt"
        )
        bundled = prompts.with_bundle(requests).sortWithinPartitions(
            "bundle", "batch_id"
        )
        with scratch_copy(bundled, "bundle") as staged_requests:
            _send_in_waves(staged_requests, model, throttle, run_id, task)
        _replay_logged_responses(task)
        if throttle.gave_up():
            raise ModelGaveUp(
                f"{model.name} keeps failing or stalling; see the log of its calls"
            )


def _send_in_waves(
    requests: DataFrame,
    model: TextModel,
    throttle: Throttle,
    run_id: int,
    task: _ModelTask,
) -> None:
    """Send requests in order until all are answered or retries are exhausted. Failed and skipped ones are retried first.

    Partition pruning limits each wave to its own bundles' files, so its cost is independent of the backlog size.
    """
    unsent_ids = iter(range(requests.count()))
    retry_ids = []
    while not throttle.gave_up() and (
        batch_ids := list(islice(chain(retry_ids, unsent_ids), throttle.wave_size))
    ):
        wave_number = task.call_log.last_batch() + 1
        bundle_requests = requests.filter(
            F.col("bundle").isin(
                sorted({batch_id // prompts.BUNDLE_SIZE for batch_id in batch_ids})
            )
        )
        calls = materialize(
            send_wave(
                bundle_requests,
                batch_ids,
                model,
                throttle,
                responses.build_response_schema(task.content),
            )
        )
        id_exprs = (
            f"bigint({wave_number << TURN_BITS}) + turn AS call_id",
            f"bigint({run_id}) AS run_id",
        )
        task.call_log.append(
            calls.selectExpr(*id_exprs, "*").drop(
                "turn", "started", "batch_id", "outcome"
            ),
            wave_number,
        )
        outcomes = calls.select("started", "batch_id", "outcome").collect()
        throttle.record(outcomes)
        retry_ids = sorted(
            {*retry_ids, *batch_ids}
            - {call.batch_id for call in outcomes if call.outcome != "failed"}
        )


def _replay_logged_responses(task: _ModelTask) -> None:
    """Store responses only from waves not yet committed to the results table, so deleted results are not restored."""
    last_logged_wave = task.call_log.last_batch()
    last_stored_wave = task.results.last_batch()
    if last_logged_wave > last_stored_wave:
        task.store(
            task.call_log.read().filter(
                F.col("call_id") >= (last_stored_wave + 1) << TURN_BITS
            ),
            last_logged_wave,
        )
