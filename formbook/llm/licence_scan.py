"""Detect licences by the digest of their normalised text, using only Spark SQL expressions.

Normalisation follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, comment and list
markers, copyright lines and spelling variants. Everything else must match exactly, so a text that adds a condition
to a licence doesn't match that licence.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.errors import require_columns
from formbook.llm.expressions import let
from formbook.llm.licence_texts import known_texts
from formbook.operators.lookup import Lookup
from formbook.runtime import single_row

LINE_START = r"(?md)^[^\p{L}\p{N}\n©(]*+"
# Require a year or symbol after "copyright", since wrapped licence text can start a line with "copyright holders".
COPYRIGHT_LINE = (
    r"(?:copyright\x20*+(?:\(c\)|©|[0-9]{4}|[\[<{](?:year|yyyy))|©|\(c\)\x20*+[0-9]{4})[^\n]*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved)?"
)
LIST_MARKER = r"\(?(?:[0-9]{1,2}|[a-h])[.)](?=\x20)"
# Maps spelling variants, as they appear after whitespace removal, to their canonical form.
SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "practise": "practice",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}


def known_licences(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue as ``licence, text``. Add rows to detect more licences, e.g. the full SPDX list."""
    licences, texts = (
        F.split(F.lit("\0".join(values)), r"\x00") for values in zip(*known_texts())
    )
    return single_row(
        spark, F.inline(F.arrays_zip(licences.alias("licence"), texts.alias("text")))
    )


def find_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id, licences, is_licence_text, matches`` for every document in `docs` (``doc_id``, ``text``).

    The full text is looked up in `catalogue` (``licence``, ``text``), as is each complete paragraph and line, to
    detect notices embedded in other text. ``matches`` lists ``licence, unit, number``, with paragraphs and lines
    numbered from 1, skipping those that are empty after normalisation. A unit that spans an entire larger unit is
    reported as the larger one. ``licences`` is sorted, and ``is_licence_text`` is true if the full text matches.

    Null or empty text has no matches, and long text is never truncated. Catalogue entries with the same normalised
    text all match. Rows with the same id, including null, are grouped into one document. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    require_columns(docs, ["doc_id", "text"], "the document table")
    catalogue = known_licences(docs.sparkSession) if catalogue is None else catalogue
    require_columns(catalogue, ["licence", "text"], "the licence catalogue")
    licences_by_digest = (
        catalogue.select("licence", F.inline(_unit_digests(F.col("text"))))
        .filter("unit = 'text' AND licence IS NOT NULL")
        .groupBy("digest")
        .agg(F.collect_set("licence").alias("names"))
    )
    units = docs.select("doc_id", F.inline_outer(_unit_digests(F.col("text"))))
    unit_matches = F.transform(
        "names", lambda name: F.struct(name.alias("licence"), "unit", "number")
    )
    return (
        Lookup.compute(licences_by_digest, ["digest"])
        .attach(units)
        .withColumn("found", unit_matches)
        .groupBy("doc_id")
        .agg(F.sort_array(F.flatten(F.collect_set("found"))).alias("matches"))
        .select(
            "doc_id",
            F.array_distinct("matches.licence").alias("licences"),
            F.array_contains("matches.unit", "text").alias("is_licence_text"),
            "matches",
        )
    )


def _unit_digests(text: Column) -> Column:
    """Return ``unit, number, digest`` for the full text and each paragraph and line, if non-empty once normalised."""

    def hash_units(unit_type: str, parts: Column) -> Column:
        return F.transform(
            parts,
            lambda part, index: F.struct(
                F.lit(unit_type).alias("unit"),
                (index + 1).alias("number"),
                _digest(part).alias("digest"),
            ),
        )

    def mask_singleton(parts: Column) -> Column:
        return F.when(F.size(parts) > 1, parts).otherwise(F.array(F.lit(None)))

    def hash_all_units(paragraphs: Column) -> Column:
        return F.concat(
            hash_units(
                "text",
                F.array(
                    F.when(
                        F.size(paragraphs) > 0, F.array_join(F.flatten(paragraphs), "")
                    )
                ),
            ),
            hash_units(
                "paragraph",
                F.transform(
                    mask_singleton(paragraphs), lambda lines: F.array_join(lines, "")
                ),
            ),
            hash_units("line", F.flatten(F.transform(paragraphs, mask_singleton))),
        )

    return F.filter(
        let(_normalise_lines(text), hash_all_units),
        lambda unit: unit["digest"].isNotNull(),
    )


def _normalise_lines(text: Column) -> Column:
    """Return each paragraph's lines normalised to lowercase letters and digits, dropping empty lines and paragraphs."""
    stripped_text = F.regexp_replace(
        F.lower(text), f"{LINE_START}(?:{COPYRIGHT_LINE}|{LIST_MARKER})", ""
    )
    paragraphs = F.split(
        F.regexp_replace(stripped_text, r"[^\p{L}\p{N}&\n]+", ""), r"\n\n"
    )
    lines = F.transform(
        paragraphs, lambda paragraph: F.array_remove(F.split(paragraph, "\n"), "")
    )
    return F.filter(lines, lambda paragraph: F.size(paragraph) > 0)


def _digest(normalised_text: Column) -> Column:
    replacements = F.array(
        *[
            F.array(F.lit(variant), F.lit(canonical))
            for variant, canonical in SPELLING_VARIANTS.items()
        ]
    )
    canonical_text = F.aggregate(
        replacements,
        normalised_text,
        lambda text, pair: F.when(
            text.contains(pair[0]), F.replace(text, pair[0], pair[1])
        ).otherwise(text),
    )
    return F.unhex(F.sha2(canonical_text, 256))
