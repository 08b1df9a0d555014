"""Parse and validate LLM responses, and compute call and run metrics.

``calls`` are rows of the call log. An item is valid if it is complete and its key was sent in
the same call. The first valid item for each key is accepted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import all_of, all_not_null, with_column_no_pushdown
from skyledger.functions.json_text import parse_object_array, parse_value
from skyledger.functions.parsing import parse_iso_date
from skyledger.keys import STATION_DAY_KEY
from skyledger.operators.ordering import first_per_group, with_global_position
from skyledger.sources.workspace import materialize

NARRATIVE_FIELDS = ("narrative",)
ITEM_KEY = ["call_id", "item_no"]
QUOTA_ERROR_PREFIX = "429"


def build_response_schema(content_fields: Sequence[str] = NARRATIVE_FIELDS) -> dict:
    """Build the JSON Schema for model responses: an array of objects with string key and content fields."""
    fields = [*STATION_DAY_KEY, *content_fields]
    item_schema = {
        "type": "object",
        "properties": {name: {"type": "string"} for name in fields},
        "required": fields,
    }
    return {"type": "array", "items": item_schema}


def validate_response_schema(calls: DataFrame, schema: dict) -> DataFrame:
    """Validate each response against a :func:`build_response_schema` schema and report the first failed check."""

    def violates_schema(item: Column) -> Column:
        values = (
            F.try_variant_get(item, f"$.{name}", "variant")
            for name in schema["items"]["required"]
        )
        return ~all_of(
            F.schema_of_variant(value).eqNullSafe("STRING") for value in values
        )

    parsed = with_column_no_pushdown(
        calls,
        "answer",
        parse_value(F.when(F.isnull("error_text"), F.col("response_text"))),
    )
    with_items = with_column_no_pushdown(
        parsed, "items", F.try_variant_get("answer", "$", "array<variant>")
    )
    with_counts = with_items.withColumns(
        {
            "item_count": F.array_size("items"),
            "bad_item_count": F.array_size(F.filter("items", violates_schema)),
        }
    )
    verdict = (
        F.when(all_not_null("error_text"), "failed")
        .when(F.isnull("answer"), "not_json")
        .when(F.isnull("items"), "not_array")
        .when(F.col("bad_item_count") > 0, "bad_items")
        .otherwise("conforms")
    )
    return with_counts.select(
        "call_id",
        "model_name",
        verdict.alias("verdict"),
        "item_count",
        "bad_item_count",
    )


def _parse_items(content_fields: Sequence[str]) -> Column:
    response = F.when(F.isnull("error_text"), F.col("response_text"))
    return parse_object_array(response, [*STATION_DAY_KEY, *content_fields])


def _classify_defect(item: Column, content_fields: Sequence[str]) -> Column:
    is_complete = all_of(
        item[name].isNotNull() for name in [*STATION_DAY_KEY, *content_fields]
    )
    was_sent = F.array_contains(
        "sent_keys", F.struct(*(item[name].alias(name) for name in STATION_DAY_KEY))
    )
    return F.when(~is_complete, "incomplete").when(
        ~F.coalesce(was_sent, F.lit(False)), "unknown_key"
    )


def parse_response_items(
    calls: DataFrame, content_fields: Sequence[str] = NARRATIVE_FIELDS
) -> DataFrame:
    """Explode well-formed responses into one row per item. ``defect`` is null for valid items."""
    items = calls.select(
        "*", F.posexplode(_parse_items(content_fields)).alias("index", "item")
    )
    return items.select(
        "call_id",
        (F.col("index") + 1).alias("item_no"),
        "called_at",
        "model_name",
        "item.*",
        _classify_defect(F.col("item"), content_fields).alias("defect"),
    )


def get_accepted_items(items: DataFrame) -> DataFrame:
    """Return the first valid item for each key."""
    return first_per_group(
        items.filter(F.isnull("defect")), STATION_DAY_KEY, ["called_at", *ITEM_KEY]
    )


def get_valid_daily_items(items: DataFrame) -> DataFrame:
    """Return valid items with ``obs_date`` parsed as a date, dropping those that fail to parse."""
    parsed = with_column_no_pushdown(
        items.filter(F.isnull("defect")), "obs_date", parse_iso_date(F.col("obs_date"))
    )
    return parsed.filter(all_not_null("obs_date"))


def get_accepted_daily_items(items: DataFrame) -> DataFrame:
    """Return the first item for each key from :func:`get_valid_daily_items`.

    Each date has only one valid string form, so it is safe to parse before deduplicating.
    Downstream joins on station and day can then reuse this step's shuffle.
    """
    return get_accepted_items(get_valid_daily_items(items))


def rejected_items(items: DataFrame) -> DataFrame:
    """Return items that are incomplete or whose key was not requested."""
    return items.filter(all_not_null("defect"))


def classify_items(items: DataFrame) -> DataFrame:
    """Label every item with a verdict, joining on the item key to avoid skew from hot station-day keys."""
    items = materialize(items)
    accepted = get_accepted_items(items).select(
        *ITEM_KEY, F.lit("accepted").alias("won")
    )
    verdict = F.coalesce("defect", "won", F.lit("duplicate"))
    return items.join(accepted, ITEM_KEY, "left").select(
        *ITEM_KEY, *STATION_DAY_KEY, *NARRATIVE_FIELDS, verdict.alias("verdict")
    )


def compute_call_outcomes(calls: DataFrame) -> DataFrame:
    """Compute each call's item counts, distinct ``usable_keys`` and outcome: 'failed', 'stalled' or 'ok'."""
    parsed = with_column_no_pushdown(
        calls, "items", F.coalesce(_parse_items(NARRATIVE_FIELDS), F.array())
    )
    validated = parsed.withColumn(
        "usable",
        F.filter(
            "items", lambda item: _classify_defect(item, NARRATIVE_FIELDS).isNull()
        ),
    )
    with_counts = validated.withColumns(
        {
            "sent": F.size("sent_keys"),
            "received": F.size("items"),
            "discarded": F.size("items") - F.size("usable"),
            "usable_keys": F.array_distinct(
                F.transform("usable", lambda item: item.dropFields(*NARRATIVE_FIELDS))
            ),
        }
    )
    outcome = F.when(all_not_null("error_text"), "failed").when(
        F.col("received") == F.col("discarded"), "stalled"
    )
    return with_counts.withColumn("outcome", outcome.otherwise("ok")).drop(
        "sent_keys", "response_text", "items", "usable"
    )


def batch_metrics(calls: DataFrame, narratives: DataFrame) -> DataFrame:
    """Count each call's discarded, duplicate, already stored and inserted items, given the stored narratives."""
    stored_keys = narratives.select(
        "station_id", F.col("obs_date").cast("string"), F.lit(True).alias("stored")
    )
    outcomes = materialize(compute_call_outcomes(calls))
    answered_keys = outcomes.select("call_id", "called_at", F.inline("usable_keys"))
    accepted_counts = (
        first_per_group(answered_keys, STATION_DAY_KEY, ["called_at", "call_id"])
        .join(stored_keys, STATION_DAY_KEY, "left")
        .groupBy("call_id")
        .agg(
            F.count("stored").cast("int").alias("already_stored"),
            F.count_if(F.isnull("stored")).cast("int").alias("inserted"),
        )
    )
    duplicate_count = (
        F.col("received")
        - F.col("discarded")
        - F.col("already_stored")
        - F.col("inserted")
    )
    metrics = outcomes.join(accepted_counts, "call_id", "left").fillna(0)
    return metrics.withColumn("duplicates", duplicate_count).select(
        "call_id",
        "sent",
        "received",
        "discarded",
        "duplicates",
        "already_stored",
        "inserted",
        "outcome",
    )


def summarize_stalled_runs(calls: DataFrame, abort_after: int = 3) -> DataFrame:
    """Return each run's failed and stalled call counts, longest stall streak and the call to abort at.

    One run may account for most of the log, so a window partitioned by run would be skewed.
    Instead, this uses gaps and islands on two global row numbers, one over all calls and one over
    stalled calls. Their difference identifies each streak.
    """
    is_failed, is_stalled = (F.col("outcome") == name for name in ("failed", "stalled"))
    outcomes = compute_call_outcomes(calls).select(
        "run_id", "called_at", "call_id", "outcome"
    )
    ordered = with_global_position(
        outcomes, ["run_id", is_failed, "called_at", "call_id"]
    )
    stalled_calls = with_global_position(
        ordered.filter(is_stalled), ["position"], "stall_no"
    )
    streaks = (
        stalled_calls.groupBy("run_id", F.col("position") - F.col("stall_no"))
        .agg(F.count("*").alias("length"), F.min("position").alias("start"))
        .groupBy("run_id")
        .agg(
            F.max("length").alias("longest_streak"),
            F.min(
                F.when(F.col("length") >= abort_after, F.col("start") + abort_after - 1)
            ).alias("position"),
        )
        .join(stalled_calls, ["run_id", "position"], "left")
        .select("run_id", "longest_streak", F.col("call_id").alias("abort_call_id"))
    )
    run_counts = ordered.groupBy("run_id").agg(
        F.count("*").alias("calls"),
        F.count_if(is_failed).alias("failed_calls"),
        F.count_if(is_stalled).alias("stalled_calls"),
    )
    return run_counts.join(streaks, "run_id", "left").fillna({"longest_streak": 0})


def find_unanswered_keys(calls: DataFrame) -> DataFrame:
    """Return requested keys that never received a valid item, with their attempt statistics."""
    sent_keys = calls.select(
        "called_at", "error_text", F.inline(F.array_distinct("sent_keys"))
    )
    attempts = (
        sent_keys.filter(all_not_null(*STATION_DAY_KEY))
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.count("error_text").alias("failed_attempts"),
            F.min("called_at").alias("first_sent_at"),
            F.max("called_at").alias("last_sent_at"),
        )
    )
    answered_keys = (
        parse_response_items(calls)
        .filter(F.isnull("defect"))
        .select(*STATION_DAY_KEY)
        .distinct()
    )
    return attempts.join(answered_keys, STATION_DAY_KEY, "left_anti")


def compute_daily_usage(calls: DataFrame) -> DataFrame:
    """Count calls, keys and errors per model and day, and find the time of the first quota error."""
    is_quota_error = _is_quota_error()
    return calls.groupBy("model_name", F.to_date("called_at").alias("call_date")).agg(
        F.count("*").alias("calls"),
        F.count_distinct("run_id").alias("runs"),
        F.sum(F.size("sent_keys")).alias("keys_sent"),
        F.count("error_text").alias("failed_calls"),
        F.count_if(is_quota_error).alias("quota_errors"),
        F.min(F.when(is_quota_error, F.col("called_at"))).alias("first_quota_error_at"),
    )


def forecast_backlog(calls: DataFrame, pending_days: DataFrame) -> DataFrame:
    """Estimate the requests and days each model would need to process ``pending_days``.

    The request estimate uses the average number of distinct valid keys per answered call. The
    daily quota is the highest number of answered calls on any day with a quota error, or null if
    the model never hit its quota.
    """
    calls_by_day = compute_call_outcomes(calls).groupBy(
        "model_name", F.to_date("called_at")
    )
    daily_usage = calls_by_day.agg(
        F.count_if(F.isnull("error_text")).alias("answered"),
        F.sum(F.size("usable_keys")).alias("usable"),
        F.bool_or(_is_quota_error()).alias("ran_out"),
    )
    model_stats = daily_usage.groupBy("model_name").agg(
        F.sum("answered").alias("answered_calls"),
        F.sum("usable").alias("usable_keys"),
        F.max(F.when(F.col("ran_out"), F.col("answered"))).alias("daily_quota"),
    )
    calls_for_backlog = F.try_divide(
        F.col("pending_days").cast("double") * F.col("answered_calls"), "usable_keys"
    )
    return (
        model_stats.withColumn("pending_days", pending_days.agg(F.count("*")).scalar())
        .withColumn("requests_needed", F.ceil(calls_for_backlog))
        .withColumn(
            "days_needed", F.ceil(F.try_divide("requests_needed", "daily_quota"))
        )
    )


def _is_quota_error() -> Column:
    return F.col("error_text").startswith(QUOTA_ERROR_PREFIX)
