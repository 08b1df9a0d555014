"""Filtering URLs by rules, and where no rule fits, by how much they resemble those that the rules allow.

One character model is counted from accepted URLs and one from rejected ones. Each is a Markov model of variable
order: a context is used only if it was seen often enough, and is blended with the shorter ones by Witten-Bell
smoothing. The difference of the two log-likelihoods per character is calibrated, on URLs that the counts have
not seen, to the probability of being acceptable.

Only built-in functions are used. A repeated URL is counted and scored once, and so is each distinct run of
characters. The models are tables, which are broadcast only if measured to be small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import total
from skyledger.llm.expressions import ascii_lower, null_to_empty
from skyledger.operators.joins import Lookup
from skyledger.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_CLASSES = ("accepted", "rejected")
# The chance of a character when nothing at all is known.
_UNSEEN_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
# Keeps the calibration finite where the held-out ratios hardly vary.
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    threshold: float = 0.5,
    url_column: str = "url",
    **options,
) -> DataFrame:
    """Add ``host``, ``path``, the fitting ``rule``, ``log_ratio``, ``p_allow`` and a ``verdict``.

    The longest fitting rule decides, and of equally long ones a block. The URLs that rules decide train the
    model, with the ``options`` of :func:`fit_url_model`, and any other is allowed from ``p_allow`` = ``threshold``.

    A URL that is null or has no ``://`` has an empty host and path; null is scored as empty, and long URLs whole.
    Without examples of both verdicts ``p_allow`` is one half. No rows give no rows.
    """
    url = null_to_empty(url_column)
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    fitting = _match_rule(host, path, rules)
    examples = pages.select(
        url.alias("url"), (fitting["verdict"] == ALLOW).alias("accepted")
    )
    scored = fit_url_model(examples, **options).score(pages, url_column)
    learned = F.when(F.col("p_allow") >= threshold, ALLOW).otherwise(BLOCK)
    return scored.withColumns(
        {
            "host": host,
            "path": path,
            "rule": fitting["rule"],
            "verdict": F.coalesce(fitting["verdict"], learned),
        }
    )


def fit_url_model(examples: DataFrame, order: int = 4, min_count: int = 5) -> UrlModel:
    """Learn from every distinct ``url`` whose ``accepted`` is true or false.

    Contexts have up to ``order`` characters and are used from ``min_count`` sightings. A fifth of the URLs is
    first scored by the counts of the others; a normal curve for each side's ratios, with the same variance and
    the same prior weight, then gives the calibration. The final counts are of all URLs.
    """
    held_out = (F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0).alias(
        "held_out"
    )
    known = materialize(
        examples.select("url", "accepted").dropna().distinct().select("*", held_out)
    )
    grams = known.select(
        "held_out",
        "accepted",
        F.explode(_char_ngrams(F.col("url"), order)).alias("gram"),
    )
    sides = F.count_if("accepted").alias("accepted"), F.count_if(
        ~F.col("accepted")
    ).alias("rejected")
    counts = materialize(grams.groupBy("gram", "held_out").agg(*sides))

    trial = CharacterModels(counts.filter("NOT held_out"), order, min_count)
    ratios = trial.log_ratios(
        known.filter("held_out").select("accepted", _url_key(F.col("url")), "url")
    )
    moments = ratios.groupBy("accepted").agg(
        F.avg("log_ratio").alias("mean"), F.var_pop("log_ratio").alias("variance")
    )
    slope, midpoint = 0.0, 0.0
    if len(found := sorted(moments.collect())) == 2:
        rejected, accepted = found
        variance = max((accepted.variance + rejected.variance) / 2, _MIN_VARIANCE)
        slope = max(accepted.mean - rejected.mean, 0.0) / variance
        midpoint = (accepted.mean + rejected.mean) / 2
    return UrlModel(CharacterModels(counts, order, min_count), slope, midpoint)


class CharacterModels:
    """The two Markov models, from the ``accepted`` and ``rejected`` counts of each longest ``gram``."""

    def __init__(self, counts: DataFrame, order: int, min_count: int) -> None:
        self.order, self.min_count = order, min_count
        endings = counts.select(*_CLASSES, F.inline(self._endings()))
        seen = endings.groupBy("context", "ending").agg(
            *(total(side).alias(side) for side in _CLASSES)
        )
        self._endings_seen = Lookup(seen)
        contexts = self._endings_seen.rows.groupBy("context").agg(
            *(total(side).alias(f"{side}_total") for side in _CLASSES),
            *(F.count_if(F.col(side) > 0).alias(f"{side}_kinds") for side in _CLASSES),
        )
        self._contexts = Lookup(
            contexts.filter(
                F.greatest(*(f"{side}_total" for side in _CLASSES)) >= min_count
            )
        )

    def log_ratios(self, urls: DataFrame) -> DataFrame:
        """Replace ``url`` by its ``log_ratio`` per character. The other columns must tell the rows apart."""
        keys = [name for name in urls.columns if name != "url"]
        grams = urls.select(
            *keys, F.explode(_char_ngrams(F.col("url"), self.order)).alias("gram")
        )
        ratios = Lookup(self._gram_ratios(grams.select("gram").distinct()))
        return (
            ratios.join(grams, "gram")
            .groupBy(*keys)
            .agg((F.sum("ratio") / F.count("*") / 1e9).alias("log_ratio"))
        )

    def _gram_ratios(self, grams: DataFrame) -> DataFrame:
        """Each gram's log ratio in billionths, so that sums do not depend on the order of adding."""
        levels = self._contexts.join(
            grams.select("gram", F.inline(self._endings())), "context"
        ).drop("context")
        figures = (
            f"{side}{figure}"
            for side in _CLASSES
            for figure in ("", "_total", "_kinds")
        )
        ladder = F.sort_array(
            F.collect_list(F.struct(F.length("ending"), *figures))
        ).alias("levels")
        ladders = self._endings_seen.join(levels, "ending").groupBy("gram").agg(ladder)
        ratio = F.log(self._smoothed("accepted") / self._smoothed("rejected"))
        return ladders.select("gram", F.rint(ratio * 1e9).cast("long").alias("ratio"))

    def _smoothed(self, side: str) -> Column:
        def blend(shorter: Column, level: Column) -> Column:
            seen = level[f"{side}_total"]
            kinds = level[f"{side}_kinds"]
            blended = (F.coalesce(level[side], F.lit(0)) + kinds * shorter) / (
                seen + kinds
            )
            return F.when(seen >= max(self.min_count, 1), blended).otherwise(shorter)

        return F.aggregate("levels", F.lit(_UNSEEN_PROBABILITY), blend)

    def _endings(self) -> Column:
        """Each ``context`` of a gram's last character, from the empty one up, and that ``ending`` of the gram."""
        levels = []
        for length in range(self.order + 1):
            context, ending = (
                F.substring("gram", self.order - length + 1, size)
                for size in (length, length + 1)
            )
            levels.append(F.struct(context.alias("context"), ending.alias("ending")))
        return F.array(*levels)


@dataclass(frozen=True)
class UrlModel:
    """The character models, and the logistic curve that turns their ratio into a probability."""

    characters: CharacterModels
    slope: float
    midpoint: float

    def score(self, rows: DataFrame, url_column: str = "url") -> DataFrame:
        """Add each URL's ``log_ratio`` and ``p_allow``."""
        url = null_to_empty(url_column)
        distinct = materialize(rows.select(url.alias("url")).distinct())
        ratios = Lookup(
            self.characters.log_ratios(distinct.select(_url_key(F.col("url")), "url"))
        )
        kept = (rows[f"`{name}`"] for name in rows.drop("log_ratio", "p_allow").columns)
        scored = ratios.join(
            rows.select(_url_key(url), F.struct(*kept).alias("row")), "key"
        )
        p_allow = (
            1 + F.tanh(self.slope * (F.col("log_ratio") - self.midpoint) / 2)
        ) / 2
        return scored.select("row.*", "log_ratio", p_allow.alias("p_allow"))


def _match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    cases = F.when(
        F.lit(False), F.lit(None).cast("struct<rule string, verdict string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    ):
        fits = F.concat(F.lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        named = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        cases = cases.when(fits, named)
    return cases


def _url_key(url: Column) -> Column:
    """A short stand-in for a URL, which each of its characters can carry however long it is."""
    return F.unhex(F.md5(url)).alias("key")


def _char_ngrams(url: Column, order: int) -> Column:
    """Each character, and the end, with the ``order`` characters before it."""
    padded = F.concat(F.lit(_START * order), F.lower(url), F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
