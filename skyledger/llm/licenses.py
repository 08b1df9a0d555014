"""Detect license names and notices by n-gram diagonal voting, using only built-in Spark functions.

Each document's word n-grams are hashed and joined to an index of template n-grams. All hits from an exact copy of
a template share the same diagonal, ``position - offset``. Insertions and deletions shift later hits to a nearby
diagonal, so nearby diagonals are merged into a band. Bands with enough hits are then verified by comparing the
actual words in order.

Documents are scanned once. Only the hits and one small row per document are shuffled.
"""

from __future__ import annotations

import re
import tomllib
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.expressions import (
    WORD_PATTERN,
    document_key,
    literal_table,
    split_words,
)
from skyledger.operators.joins import Lookup

BUILT_IN_TEMPLATES = Path(__file__).with_suffix(".toml")
_TEMPLATE_SCHEMA = (
    "name string, label string, min_similarity double, length int, gram int, drift int"
)


@dataclass(frozen=True)
class Template:
    """Reference text that identifies the license ``label``. A ``min_similarity`` of 1 requires an exact word match."""

    name: str
    label: str
    text: str
    min_similarity: float = 1.0

    def __post_init__(self) -> None:
        if not self.length or not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"template {self.name!r} needs words, and a min_similarity above 0 and up to 1"
            )

    @property
    def length(self) -> int:
        """The number of words in the template."""
        return len(re.findall(WORD_PATTERN, self.text.encode().lower().decode()))


def read_templates(path: str | Path = BUILT_IN_TEMPLATES) -> list[Template]:
    """Load the ``templates`` entries from a TOML file."""
    return [
        Template(**entry)
        for entry in tomllib.loads(Path(path).read_text(encoding="utf-8"))["templates"]
    ]


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template],
    gram: int = 3,
    max_drift: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_words`` and license ``matches``, with the matches sorted by position.

    A match has ``start`` and ``end`` word offsets, the ``template``, its ``label``, and a ``similarity``: the number
    of words matched in order, divided by the longer of the span and the template. ``max_drift`` is the maximum
    number of words inserted or deleted at any one position. Overlapping matches are all reported.

    Null and empty texts have no words and no matches, and long texts are not truncated. Rows are deduplicated by
    id and text, even when the id is null. Empty input produces empty output.
    """
    if not templates or gram < 1:
        raise ValueError("a scan needs a template and a positive gram")
    tokenized = documents.select(
        document_key(id_column, text_column).alias("document"),
        split_words(text_column).alias("words"),
    )
    ngrams = _explode_ngrams(
        tokenized, sorted({min(gram, template.length) for template in templates})
    )
    joined = _build_template_index(
        documents.sparkSession, templates, gram, max_drift
    ).join(ngrams, "hash")
    # Always keep position 0 so that documents without hits appear in the output without a second scan.
    hits = joined.filter(F.isnotnull("template") | (F.col("position") == 0))
    matches = _merge_into_bands(_group_by_diagonal(hits)).select(
        "document", "n_words", _verify_band().alias("match")
    )
    grouped = matches.groupBy("document", "n_words").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    return grouped.select(
        F.col("document.id").alias(id_column), F.col("n_words").cast("long"), "matches"
    )


def _explode_ngrams(df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per ``position`` and n-gram length, with the words (``run``) and ``hash``."""
    other_columns = [name for name in df.columns if name != "words"]
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(f"w{offset}")
        for offset in range(max(lengths))
    ]
    zipped = df.select(
        *other_columns,
        F.size("words").alias("n_words"),
        F.arrays_zip(*shifted).alias("runs"),
    )
    ngrams = zipped.select(
        *other_columns, "n_words", F.posexplode_outer("runs").alias("position", "run")
    )
    words = [F.col(f"run.w{offset}") for offset in range(max(lengths))]
    hashes = [
        F.struct(F.lit(k).alias("k"), F.xxhash64(F.lit(k), *words[:k]).alias("hash"))
        for k in lengths
    ]
    hashed = ngrams.select("*", F.inline(F.array(*hashes)))
    return hashed.withColumn("position", F.coalesce("position", F.lit(0)))


def _build_template_index(
    spark: SparkSession, templates: Sequence[Template], gram: int, max_drift: int
) -> Lookup:
    template_rows = [
        {
            **asdict(template),
            "length": template.length,
            "gram": min(gram, template.length),
            "drift": min(
                max_drift, int((1 - template.min_similarity) * template.length)
            ),
        }
        for template in templates
    ]
    table = literal_table(spark, template_rows, f"{_TEMPLATE_SCHEMA}, text string")
    tokenized = table.select(
        F.struct(*table.columns[:-1]).alias("template"),
        split_words("text").alias("words"),
    )
    ngrams = _explode_ngrams(tokenized, sorted({row["gram"] for row in template_rows}))
    complete = ngrams.filter("k = template.gram AND position + k <= n_words")
    return Lookup(
        complete.select(
            "hash",
            "template",
            F.col("position").alias("offset"),
            F.col("run").alias("wanted"),
        )
    )


def _group_by_diagonal(hits: DataFrame) -> DataFrame:
    """Group hits by diagonal, flagging whether each hit's words equal the template's to detect hash collisions."""
    same_words = F.expr("slice(array(run.*), 1, k) = slice(array(wanted.*), 1, k)")
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    hit = F.struct("position", "offset", same_words.alias("same_words"))
    return hits.groupBy("document", "n_words", "template", diagonal).agg(
        F.collect_set(hit).alias("hits")
    )


def _merge_into_bands(diagonals: DataFrame) -> DataFrame:
    """Merge the hits of consecutive diagonals into one band when their gap is within the template's drift."""
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "template.drift"
    )
    flagged = diagonals.repartition("document").withColumn("apart", starts_new_band)
    banded = flagged.withColumn("band", F.count_if("apart").over(window))
    return banded.groupBy("document", "n_words", "template", "band").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    )


def _verify_band() -> Column:
    """Return a band's match, or null. Only hits that advance in both the document and the template are counted."""
    gram, length, min_similarity = (
        F.col(f"template.{name}") for name in ("gram", "length", "min_similarity")
    )

    def build_alignment(
        start: Column, position: Column, offset: Column, matched_words: Column
    ) -> Column:
        return F.struct(
            start.alias("start"),
            position.alias("position"),
            offset.alias("offset"),
            matched_words.alias("agreed"),
        )

    def add_hit(acc: Column, hit: Column) -> Column:
        new_words = F.least(hit.position - acc.position, hit.offset - acc.offset, gram)
        updated = build_alignment(
            F.coalesce(acc.start, hit.position),
            hit.position,
            hit.offset,
            acc.agreed + new_words,
        )
        return F.when(hit.same_words & (new_words > 0), updated).otherwise(acc)

    def to_match(alignment: Column) -> Column:
        end = alignment.position + gram
        similarity = alignment.agreed / F.greatest(length, end - alignment.start)
        match = F.struct(
            alignment.start.cast("long").alias("start"),
            end.cast("long").alias("end"),
            F.col("template.name").alias("template"),
            F.col("template.label").alias("label"),
            similarity.alias("similarity"),
        )
        return F.when(similarity >= min_similarity, match)

    initial = build_alignment(F.lit(None).cast("int"), -gram, -gram, F.lit(0))
    return F.when(
        F.size("hits") * gram / length >= min_similarity,
        F.aggregate("hits", initial, add_hit, to_match),
    )
