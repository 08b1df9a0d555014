"""Finding credentials in text, with a random forest to remove the false positives. Built-in functions only.

One generous pattern proposes candidates. Each is judged by its length, its transitions between characters, how
much of it dictionary words cover, its document's path and the words beside it. The forest is trained by MLlib
and then written out as one SQL expression, so that scanning and redacting are projections that shuffle nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import with_column_no_pushdown, bind_once
from skyledger.llm.expressions import null_to_empty, running_totals
from skyledger.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    build_feature_sql,
)
from skyledger.sources.workspace import materialize

REDACTED = "[REDACTED]"
_TEXT_COLUMNS = ("value", "before", "after", "path")
_TREE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class SecretForest:
    """The dictionary that the features use, and each tree as SQL that gives 0 or 1 for an array ``x`` of them."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]

    def score_sql(self, value: str, before: str, after: str, path: str) -> str:
        """SQL for the share of trees that take a finding for a secret, over SQL for its four texts."""
        features = _feature_array(self.dictionary, value, before, after, path)
        return f"transform(array({features}), x -> ({' + '.join(self.trees)}) / {len(self.trees)})[0]"


def scan_secrets(
    documents: DataFrame,
    forest: SecretForest,
    threshold: float = 0.5,
    text_column: str = "text",
    path_column: str | None = "source",
) -> DataFrame:
    """Add the ``findings`` in each text, and the text with every secret replaced by a mark as ``redacted``.

    A finding has its ``start`` and ``end`` in characters from 0, its ``score``, and ``is_secret``; never the value.
    It is a secret if it, or the same value elsewhere in the text, scores ``threshold`` or more. A null text has no
    findings and stays null, a null path says nothing, and long texts are scanned whole. No rows give no rows.
    """
    scanned = with_column_no_pushdown(
        documents, "findings", _scan(forest, threshold, text_column, path_column)
    )
    return scanned.withColumns(
        {"findings": F.col("findings.findings"), "redacted": F.col("findings.redacted")}
    )


def redact_secrets(
    documents: DataFrame,
    forest: SecretForest,
    threshold: float = 0.5,
    text_column: str = "text",
    path_column: str | None = "source",
    length_column: str | None = None,
) -> DataFrame:
    """The same rows and columns with each text redacted, and ``length_column`` counted anew where a text changed."""
    scanned = with_column_no_pushdown(
        documents, text_column, _scan(forest, threshold, text_column, path_column)
    )
    scan = F.col(text_column)
    changes = {text_column: scan["redacted"]}
    if length_column:
        changed = F.exists(scan["findings"], lambda finding: finding.is_secret)
        changes[length_column] = F.when(changed, F.length(scan["redacted"])).otherwise(
            F.col(length_column)
        )
    return scanned.withColumns(changes)


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    trees: int = 21,
    depth: int = 10,
    max_findings: int = 50_000,
    seed: int = 0,
) -> SecretForest:
    """Learn ``is_secret`` from a finding's ``value``, the text ``before`` and ``after`` it, and its ``path``.

    At most ``max_findings`` are used, chosen by a hash, so the order of rows has no effect. Findings without
    label are ignored and null texts are empty. With no labelled finding at all this raises a ``ValueError``.
    """
    labelled = findings.dropna(subset="is_secret").select(
        "is_secret", *(null_to_empty(name).alias(name) for name in _TEXT_COLUMNS)
    )
    drawn = materialize(
        labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_findings)
    )
    if drawn.isEmpty():
        raise ValueError("no finding is labelled")
    features = array_to_vector(F.expr(_feature_array(dictionary, *_TEXT_COLUMNS)))
    examples = materialize(
        drawn.select(
            F.col("is_secret").cast("double").alias("label"), features.alias("features")
        )
    )
    learner = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=seed
    )
    fitted = learner.setFeatureSubsetStrategy("0.5").fit(examples)
    return SecretForest(
        tuple(dictionary),
        tuple(
            _tree_to_sql(_TREE_LINE.finditer(tree.toDebugString))
            for tree in fitted.trees
        ),
    )


def get_common_words(
    documents: DataFrame, size: int = 3000, text_column: str = "text"
) -> list[str]:
    """A dictionary in the corpus's own languages: its ``size`` commonest words of 4 to 12 letters a-z."""
    words = F.regexp_extract_all(
        text_column, F.lit(r"(?<!\S)[a-z]{4,12}+(?![^\s.,;:!?])"), 0
    )
    counts = documents.select(F.explode(words).alias("word")).groupBy("word").count()
    return [
        row.word
        for row in counts.orderBy(F.desc("count"), "word").limit(size).collect()
    ]


def _scan(
    forest: SecretForest, threshold: float, text_column: str, path_column: str | None
) -> Column:
    """A text's ``findings`` and its ``redacted`` form. Only a text with candidates is matched a second time."""
    text = f"`{text_column}`"
    path = f"coalesce(string(`{path_column}`), '')" if path_column else "''"
    # A long name is a candidate itself, and must still count as the neighbour of its value.
    before = "concat_ws('', get(candidates, place - 1), gaps[place])"
    score = forest.score_sql("candidate", before, "gaps[place + 1]", "given.path")
    judged = F.expr(f"""
        transform(array(struct({text} AS text, {path} AS path)), given ->
        transform(array(regexp_extract_all(coalesce(given.text, ''), r'{CANDIDATE_PATTERN}', 0)), candidates ->
        transform(array(if(size(candidates) > 0, split(given.text, r'{CANDIDATE_PATTERN}'), array(given.text))), gaps ->
            named_struct(
                'candidates', candidates, 'gaps', gaps, 'scores', transform(candidates, (candidate, place) -> {score})
            ))[0])[0])[0]""")

    def outcome(parts: Column) -> Column:
        def confirmed(place: Column) -> Column:
            return parts.scores[place] >= threshold

        def verdicts(disputed: Column) -> Column:
            return F.transform(
                parts.candidates,
                lambda value, at: confirmed(at) | F.array_contains(disputed, value),
            )

        def reported(secret: Column) -> Column:
            return F.struct(
                _build_findings(parts, secret).alias("findings"),
                _redact_text(parts, secret).alias("redacted"),
            )

        # Only values that are judged both ways are searched for, so a dump of keys takes linear time.
        secrets = F.filter(parts.candidates, lambda _, place: confirmed(place))
        harmless = F.filter(parts.candidates, lambda _, place: ~confirmed(place))
        return bind_once(
            bind_once(F.array_intersect(secrets, harmless), verdicts), reported
        )

    return bind_once(judged, outcome)


def _feature_array(
    dictionary: Sequence[str], value: str, before: str, after: str, path: str
) -> str:
    near = (
        f"substring({before}, -{CONTEXT_CHARS})",
        f"substring({after}, 1, {CONTEXT_CHARS})",
    )
    return f"array({', '.join(f'double({sql})' for sql in build_feature_sql(dictionary, value, *near, path).values())})"


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    """A tree, from the description that lists each node before its two branches."""
    feature, bound, vote = next(nodes).groups()
    return (
        str(int(float(vote)))
        if vote
        else f"if(x[{feature}] <= {bound}D, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"
    )


def _build_findings(parts: Column, secret: Column) -> Column:
    def finding(end: Column, place: Column) -> Column:
        where = (end - F.length(parts.candidates[place])).alias("start"), end.alias(
            "end"
        )
        return F.struct(
            *where, parts.scores[place].alias("score"), secret[place].alias("is_secret")
        )

    lengths = F.transform(
        parts.candidates,
        lambda value, place: F.length(parts.gaps[place]) + F.length(value),
    )
    return F.transform(running_totals(lengths), finding)


def _redact_text(parts: Column, secret: Column) -> Column:
    def with_following(gap: Column, place: Column) -> Column:
        return F.concat_ws(
            "",
            gap,
            F.when(F.get(secret, place), REDACTED).otherwise(
                F.get(parts.candidates, place)
            ),
        )

    return F.when(
        F.isnotnull(parts.gaps[0]),
        F.array_join(F.transform(parts.gaps, with_following), ""),
    )
