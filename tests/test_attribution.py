"""Tests for detecting numbers that a narrative attributes to the wrong metric. All texts are synthetic."""

from datetime import date, timedelta

from skyledger.plans import live, verification
from tests.builders import (
    ALDER,
    make_inventory_line,
    make_reading,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import sample_data

START_DATE = date(2023, 1, 1)
TEMPERATURES = {"TMAX": 200, "TMIN": 50}


def write_narrative_tables(
    data_dir, texts, values=TEMPERATURES, drafts=(), more_readings=()
):
    """Write input tables with one day of the given raw values per narrative or draft."""
    days = [
        START_DATE + timedelta(offset) for offset in range(max(len(texts), len(drafts)))
    ]
    return write_tables(
        data_dir,
        observations=[
            *(
                make_reading(ALDER, day, *value)
                for day in days
                for value in values.items()
            ),
            *more_readings,
        ]
        * 2,
        narratives=[
            (ALDER, day, text, None, None)
            for day, text in zip([*days, START_DATE - timedelta(1)], [*texts, "1 mm"])
        ],
        narrative_drafts=[(ALDER, day, text) for day, text in zip(days, drafts)],
        inventory_lines=[
            make_inventory_line(ALDER, element)
            for element in {*values, *(row[2] for row in more_readings)}
        ],
    )


def collect_attribution_issues(spark, data):
    rows = collect_sorted_rows(
        verification.misattributed_numbers(spark, data),
        "obs_date",
        "mention_no",
        "said_of",
        "verdict",
    )
    return [
        ((day - START_DATE).days, mention_no, attributed_metric or verdict)
        for day, mention_no, attributed_metric, verdict in rows
    ]


def test_learns_context_before_after_and_far_from_number(spark, tmp_path):
    templates = [
        "It topped out at {} celsius, and bottomed out at {} celsius.",
        "{} celsius was the afternoon's figure while {} celsius was the dawn's figure.",
        "The noon value that the observer wrote in the book was {}celsius; "
        "the night value that the observer wrote in the book was {}celsius.",
        "The air cooled from {} celsius down to {} celsius.",
    ]
    swapped_texts, correct_texts = (
        [template.format(*pair) for template in templates]
        for pair in ((5, 20), (20, 5))
    )
    edge_case_texts = [
        "20 celsius? " + "Später. " * 3000 + "It TOPPED out at: 5Celsius",
        "It topped out at 99 celsius.",
        "No numbers.",
        "",
    ]
    data = write_narrative_tables(
        tmp_path,
        [
            *swapped_texts,
            *edge_case_texts,
            "A rare wording: 5 celsius.",
            *correct_texts * 25,
        ],
    )
    injected_errors = [
        (day, mention_no, metric)
        for day in range(4)
        for mention_no, metric in ((1, "TMAX"), (2, "TMIN"))
    ]
    assert collect_attribution_issues(spark, data) == [
        *injected_errors,
        (4, 1, "unjudged"),
        (4, 2, "TMAX"),
        (8, 1, "unjudged"),
    ]


def test_metric_name_after_number_outweighs_common_prefix(spark, tmp_path):
    format_text = "The city recorded {} mm of {}.".format
    rare_texts = [
        format_text(30, "snow"),
        format_text(3, "snow"),
        format_text(30, "precipitation"),
        format_text(30, "flakes"),
    ]
    data = write_narrative_tables(
        tmp_path,
        [*rare_texts, *[format_text(3, "precipitation")] * 40],
        {"PRCP": 30, "SNOW": 30},
    )
    assert collect_attribution_issues(spark, data) == [
        (1, 1, "SNOW"),
        (2, 1, "PRCP"),
        (3, 1, "unjudged"),
    ]


def test_does_not_learn_from_stop_words_or_metric_frequency(spark, tmp_path):
    texts = [
        "A gauge showed 30 mm.",
        "It was 30 mm.",
        *["It was 3 mm."] * 28,
        *["A gauge showed 3 mm."] * 40,
    ]
    snow_readings = [
        make_reading(ALDER, START_DATE + timedelta(offset), "SNOW", 30)
        for offset in range(30)
    ]
    data = write_narrative_tables(
        tmp_path, texts, {"PRCP": 30}, more_readings=snow_readings
    )
    assert {verdict for *_, verdict in collect_attribution_issues(spark, data)} == {
        "unjudged"
    }


def test_equal_metric_values_are_not_flagged(spark, tmp_path):
    assert (
        collect_attribution_issues(
            spark,
            write_narrative_tables(
                tmp_path, ["The high was 7 celsius."], {"TMAX": 70, "TMIN": 70}
            ),
        )
        == []
    )


def test_no_false_positives_for_snow_depth_or_generic_sample_sentences(spark):
    misattributed_df = verification.misattributed_numbers(
        spark, sample_data("sf0.01")
    ).filter("verdict = 'misattributed'")
    assert misattributed_df.filter(
        "wording LIKE '%lay on the ground' AND array_contains(fits, 'SNWD')"
    ).isEmpty()
    assert misattributed_df.filter("wording = 'one instrument showed #'").isEmpty()
    assert misattributed_df.filter("origin = 'narrative_drafts'").count() > 50


def test_judge_falls_back_to_built_in_checks_without_model(spark, tmp_path):
    format_text = "The high was {} celsius and the low was {} celsius.".format
    texts = [
        format_text(20.0, 5.0),
        format_text(5.0, 20.0),
        format_text(20.0, 6.0),
        "The high was 20.0 celsius.",
    ]
    data = write_narrative_tables(tmp_path, texts, drafts=texts[::-1])
    narrative_results = collect_sorted_rows(
        live.judge_narratives(spark, data),
        "obs_date",
        "judgement",
        "reason",
        "judge_name",
    )
    assert [row[1:] for row in narrative_results] == [
        ("no_source", None, None),
        ("faithful", "No check finds a fault.", "built-in checks"),
        (
            "unfaithful",
            "20.0 celsius is said of TMIN, but is the value of TMAX.",
            "built-in checks",
        ),
        ("unfaithful", "No metric with that unit is 6.0.", "built-in checks"),
        (
            "unfaithful",
            "It breaks the writing rules: value_omitted.",
            "built-in checks",
        ),
    ]
    draft_results = collect_sorted_rows(
        verification.judge_drafts(spark, data), "obs_date", "reason"
    )
    assert [reason for _, reason in draft_results] == [
        row[2] for row in narrative_results[:0:-1]
    ]
