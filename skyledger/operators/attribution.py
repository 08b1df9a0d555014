"""Attribute each number in a narrative to the metric it describes.

A number's ``fits`` are the metrics whose value it matches that day; its ``rivals`` are the other metrics with the
same unit. The surrounding clause disambiguates them in one of two ways: it contains a known metric keyword, or it
contains a *cue* (a single word or the full wording) whose metric is learned from the corpus. This works because most
narratives are correct: on days when two metrics differ, the number next to a cue nearly always matches the same one.

Comparing two metrics only on those days prevents uninformative words from being associated with a frequent metric.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import prose
from skyledger.functions.columns import (
    all_not_null,
    matching_labels,
    with_column_no_pushdown,
)
from skyledger.keys import STATION_DAY_KEY
from skyledger.operators.elements import Element
from skyledger.operators.fact_checks import TOLERANCE, mention_matches
from skyledger.operators.joins import join_lookup
from skyledger.sources.workspace import materialize

# Keywords for common elements. An element's code and the words in its description also count as keywords.
METRIC_WORDS = {
    "TMAX": ("high", "highest", "hottest", "max", "maximum", "peak", "warmest"),
    "TMIN": ("coldest", "coolest", "low", "lowest", "min", "minimum"),
    "TAVG": ("average", "averaged", "mean"),
    "PRCP": ("precipitation", "rain", "rainfall"),
    "SNOW": ("snow", "snowfall"),
    "SNWD": ("cover", "depth", "ground", "snow", "snowpack"),
}
# Stop words, excluded from cue learning.
CONNECTIVES = (
    "a",
    "an",
    "as",
    "at",
    "by",
    "for",
    "in",
    "is",
    "it",
    "its",
    "of",
    "on",
    "or",
    "the",
    "to",
    "was",
    "were",
)
# A cue is decisive if one metric has this share of its occurrences, after adding a pseudocount to the total.
CLEAR_SHARE, DOUBT = 0.75, 3
WORD_USES_PER_WORDING = 4

_CASE_COLUMNS = ["wording", "words", "fits", "rivals", "valued"]
_OUTCOMES = ["won", "lost"]


def match_mentions(
    narratives: DataFrame,
    days: DataFrame,
    elements: Sequence[Element],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each number that matches a value for its station-day, with its clause, ``fits`` and ``rivals``.

    ``valued`` lists the rivals that have a non-null value that day.
    """
    available = [elem for elem in elements if elem.column in days.columns]
    units = [elem.unit for elem in elements]
    text = F.col("narrative")
    mention = F.col("mention.found")
    mentions = F.arrays_zip(
        prose.extract_mentions(text, units).alias("found"),
        prose.extract_clauses(text, units).alias("clause"),
    )
    exploded = narratives.join(days, STATION_DAY_KEY).select(
        "*", F.posexplode(mentions).alias("index", "mention")
    )
    matched = with_column_no_pushdown(
        exploded,
        "fits",
        matching_labels(
            {elem.name: mention_matches(mention, elem, tolerance) for elem in available}
        ),
    )
    same_unit = {
        elem: mention.unit == prose.ascii_lower(F.lit(elem.unit)) for elem in available
    }
    candidates = matching_labels({elem.name: cond for elem, cond in same_unit.items()})
    observed = matching_labels(
        {
            elem.name: cond & all_not_null(elem.column)
            for elem, cond in same_unit.items()
        }
    )
    return matched.filter(F.size("fits") > 0).select(
        *narratives.drop("narrative").columns,
        (F.col("index") + 1).alias("mention_no"),
        "mention.found.*",
        "mention.clause.*",
        "fits",
        F.array_except(candidates, "fits").alias("rivals"),
        F.array_except(observed, "fits").alias("valued"),
    )


def attribute_mentions(mentions: DataFrame, elements: Sequence[Element]) -> DataFrame:
    """Add a ``verdict`` to each mention returned by :func:`match_mentions`.

    The verdict is 'misattributed' if the clause favours a rival (reported in ``said_of``) over every matching metric,
    'confirmed' if it rules out every rival, and 'unjudged' otherwise. Mentions are first deduplicated into distinct
    cases, so a wording shared by most narratives is evaluated once.
    """
    keyed = mentions.withColumn("case", F.xxhash64(F.to_json(F.struct(*_CASE_COLUMNS))))
    cases = materialize(
        keyed.filter(F.size("rivals") > 0).groupBy("case", *_CASE_COLUMNS).count()
    )
    comparisons = _compare_candidates(cases, elements)
    by_rival = comparisons.groupBy("case", "rival").agg(
        F.bool_and(F.col("upheld").eqNullSafe(False)).alias("preferred"),
        F.bool_or("upheld").alias("ruled_out"),
        F.max("backing").alias("backing"),
    )
    verdicts = by_rival.groupBy("case").agg(
        F.max(F.when(F.col("preferred"), F.struct("backing", "rival")))["rival"].alias(
            "said_of"
        ),
        F.bool_or(~F.col("ruled_out").eqNullSafe(True)).alias("open"),
    )
    verdict = (
        F.when(all_not_null("said_of"), "misattributed")
        .when(F.col("open"), "unjudged")
        .otherwise("confirmed")
    )
    classified = join_lookup(keyed, verdicts, ["case"]).withColumn("verdict", verdict)
    return classified.drop("case", "words", "rivals", "valued", "open")


def _compare_candidates(cases: DataFrame, elements: Sequence[Element]) -> DataFrame:
    """Return whether the clause supports the fit (``upheld``) per case, ``fit`` and ``rival``; null if inconclusive.

    Evidence is applied in order of precedence: a wording that clearly supports the fit, a known keyword, a wording
    that clearly supports the rival, then individual words. Individual words cannot reject the fit if another word was
    never seen with the rival, since that word may be the metric's actual name. ``backing`` ranks rivals by strength
    of evidence.
    """
    content_words = F.array_except("words", F.lit(list(CONNECTIVES)))
    cues = F.when(
        F.size(content_words) > 0, F.array_prepend(content_words, F.col("wording"))
    )
    named = matching_labels(
        {
            elem.name: F.arrays_overlap("words", F.lit(_metric_keywords(elem)))
            for elem in elements
        }
    )
    cues_df = (
        cases.withColumns({"cues": cues, "named": named})
        .withColumn("fit", F.explode("fits"))
        .withColumn("rival", F.explode("rivals"))
        .select("*", F.posexplode_outer("cues").alias("place", "cue"))
    )
    with_outcomes = join_lookup(
        cues_df, _count_cue_outcomes(cues_df), ["cue", "fit", "rival"]
    ).fillna(0, _OUTCOMES)
    fit_count = F.col("won")
    rival_count = F.col("lost")
    is_wording = F.col("place") == 0
    has_fit_keyword, has_rival_keyword = (
        F.array_contains("named", F.col(name)) for name in ("fit", "rival")
    )
    supports_fit = (
        F.when(F.bool_or(is_wording & _is_clear_majority(fit_count, rival_count)), True)
        .when(
            F.bool_or(has_fit_keyword != has_rival_keyword), F.bool_or(has_fit_keyword)
        )
        .when(F.bool_or(is_wording & _is_clear_majority(rival_count, fit_count)), False)
        .when(F.bool_or(_is_clear_majority(fit_count, rival_count)), True)
        .when(
            F.bool_or(_is_clear_majority(rival_count, fit_count))
            & F.bool_and(is_wording | (rival_count > 0)),
            False,
        )
    )
    support = F.max(
        F.struct(
            has_rival_keyword.alias("named"), is_wording.alias("whole"), rival_count
        )
    ).alias("backing")
    return with_outcomes.groupBy("case", "fit", "rival").agg(
        supports_fit.alias("upheld"), support
    )


def _count_cue_outcomes(cues_df: DataFrame) -> DataFrame:
    """Count how often a cue's number matched ``fit`` but not ``rival``, and vice versa, when both had values.

    Each wording's contribution to a word's counts is capped, so a word is decisive only if it indicates the same
    metric across several wordings.
    """
    comparable = cues_df.filter(F.array_contains("valued", F.col("rival")))
    symmetric_pairs_sql = "stack(2, fit, rival, count, 0L, rival, fit, 0L, count) AS (fit, rival, won, lost)"
    pairs = comparable.selectExpr("cue", "wording", symmetric_pairs_sql)
    by_wording = pairs.groupBy("cue", "fit", "rival", "wording").agg(
        *(F.sum(c).alias(c) for c in _OUTCOMES)
    )
    capped_weight = F.least(
        F.lit(1), WORD_USES_PER_WORDING / (F.col("won") + F.col("lost"))
    )
    weight = F.when(F.col("cue") == F.col("wording"), 1).otherwise(capped_weight)
    return by_wording.groupBy("cue", "fit", "rival").agg(
        *(F.sum(weight * F.col(c)).alias(c) for c in _OUTCOMES)
    )


def _is_clear_majority(supporting_count: Column, opposing_count: Column) -> Column:
    return supporting_count >= CLEAR_SHARE * (supporting_count + opposing_count + DOUBT)


def _metric_keywords(element: Element) -> list[str]:
    description_words = re.findall(r"[^\W\d_]+", element.description.lower())
    return sorted(
        {
            element.column,
            *METRIC_WORDS.get(element.name, ()),
            *(set(description_words) - set(CONNECTIVES)),
        }
    )
