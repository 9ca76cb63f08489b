"""Detect credentials in text and correlate their parts, using only Spark SQL expressions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are specific enough to
be reported on their own. Weak patterns, such as a username, a short password or 40 random characters, are reported
only if a complementary part occurs nearby in the same scope (a paragraph or a ``[section]``).
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.errors import InputError, require_columns
from formbook.llm.expressions import let
from formbook.operators.lookup import Lookup
from formbook.runtime import materialize_to_parquet

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
DEFAULT_MAX_DISTANCE = 300


@dataclass(frozen=True)
class SecretPattern:
    """Detection rule for a credential part. Matches are leftmost and non-overlapping; spans cover `value` only."""

    name: str
    role: str
    value: str
    """Regex for the credential part. Neither this nor `lead` may contain capturing groups."""
    lead: str = ""
    """Regex for the prefix that must immediately precede the value."""
    min_length: int = 1
    is_weak: bool = False
    """Whether a match requires a nearby complement: an identifier or endpoint for a secret, and vice versa."""


ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""

SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        "[A-Za-z0-9+/_.=-]+",
        "(?i:password|passwd|secret|token|api_?key)" + ASSIGNMENT_REGEX,
        12,
    ),
    SecretPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", SECRET, "[0-9a-f]{16,}"),
    SecretPattern(
        "password",
        SECRET,
        r"""[^\s"',;]{4,}""",
        "(?i:password|passwd|pwd|secret)" + ASSIGNMENT_REGEX,
        is_weak=True,
    ),
    SecretPattern(
        "key",
        SECRET,
        "(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))(?=.[a-z]*+[A-Z0-9])(?=[A-Z0-9+/]*+[a-z]).{40}",
        is_weak=True,
    ),
    SecretPattern(
        "url_password", SECRET, r"[^\s/@]++(?=@)", r"://[^\s/@:]*+:", is_weak=True
    ),
    SecretPattern(
        "account",
        IDENTIFIER,
        "[A-Za-z0-9_.@+-]{3,}",
        "(?i:user(?:_?name|_?id)?|login|client_?id|account_?(?:s?id|name))"
        + ASSIGNMENT_REGEX,
        is_weak=True,
    ),
    SecretPattern(
        "url_host",
        ENDPOINT,
        "[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?",
        r"://(?:[^\s/@]++@)?",
        is_weak=True,
    ),
    SecretPattern(
        "host",
        ENDPOINT,
        "[A-Za-z0-9.-]{3,}+(?!://)(?::[0-9]+)?",
        "(?i:host(?:name)?|server|endpoint)" + ASSIGNMENT_REGEX,
        is_weak=True,
    ),
)
SCOPE_BREAK = SecretPattern(
    "scope_break", "break", r"\n(?=[\x20\t\r]*+(?:\n|\[[^\]\n]{1,80}\]\r?\n))"
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    reach: int = DEFAULT_MAX_DISTANCE,
    with_lead: Collection[str] = (),
) -> DataFrame:
    """Scan `docs` (``doc_id``, ``text``) for credentials and return ``doc_id, spans`` for each row.

    Spans are ``kind, start, end`` with zero-based, end-exclusive code point offsets, sorted by start and then by
    position in `patterns`. A weak match is reported if it is within `reach` code points of a complement, unless a
    strong span already covers it. Texts are never truncated; null or empty texts have no spans. IDs may be
    duplicated or null, other columns are ignored, and empty input produces empty output.

    For patterns named in `with_lead`, spans include the prefix, e.g. ``token=`` as well as its value.
    """
    require_columns(docs, ["doc_id", "text"], "the document table")
    findings = _spans_by_text(docs, patterns, reach, with_lead).attach(
        docs.select("doc_id", _text_key())
    )
    return findings.select(
        "doc_id", F.coalesce("spans", F.array().cast(SPANS_SCHEMA)).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    reach: int = DEFAULT_MAX_DISTANCE,
    marker: str = "<redacted>",
) -> DataFrame:
    """Replace the spans reported by `find_secrets` with `marker`, merging overlapping or adjacent spans.

    All rows and other columns are preserved, and null texts remain null.
    """
    require_columns(docs, ["text"], "the document table")
    findings = _spans_by_text(docs, patterns, reach).attach(
        docs.select(F.struct("*").alias("row"), _text_key())
    )
    text, spans = F.col("row.text"), F.col("spans")
    redacted = F.when(spans.isNull(), text).otherwise(
        _replace_spans(text, spans, marker)
    )
    return findings.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def _text_key() -> Column:
    """Hash the text as the join key, so duplicate texts are correlated only once and IDs need not be unique."""
    return F.unhex(F.sha2("text", 256)).alias("text_key")


def _spans_by_text(
    docs: DataFrame,
    patterns: Sequence[SecretPattern],
    reach: int,
    with_lead: Collection[str] = (),
) -> Lookup:
    if reach < 1:
        raise InputError("reach must be at least 1")
    candidates = materialize_to_parquet(
        _find_candidates(docs, patterns), "credential-parts"
    )
    findings = candidates.filter("NOT is_weak").unionByName(
        _join_nearby_complements(candidates.filter("is_weak"), candidates, reach)
    )
    if with_lead:
        prefix_length = F.when(F.col("kind").isin(*with_lead), F.col("lead")).otherwise(
            0
        )
        findings = findings.withColumn("start", F.col("start") - prefix_length)
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rank", "end", "kind"))
    )
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return Lookup.compute(
        findings.groupBy("text_key").agg(spans.alias("spans")), ["text_key"]
    )


def _find_candidates(docs: DataFrame, patterns: Sequence[SecretPattern]) -> DataFrame:
    """Return one row per candidate match in each distinct text, with its span and scope index."""
    all_patterns = [*patterns, SCOPE_BREAK]
    text = F.col("text")

    def with_scope_breaks(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            F.concat(matches, _find_matches(text, SCOPE_BREAK, len(patterns))),
        )

    def get_pattern_attr(attribute: str) -> Column:
        return F.get(
            F.lit([getattr(pattern, attribute) for pattern in all_patterns]),
            F.col("rank"),
        )

    matches = let(
        F.concat(
            *[
                _find_matches(text, pattern, rank)
                for rank, pattern in enumerate(patterns)
            ]
        ),
        with_scope_breaks,
    )
    text_window = Window.partitionBy("text_key").orderBy("start")
    is_break = F.col("rank") == len(patterns)
    return (
        docs.select(_text_key(), F.inline(matches))
        .distinct()
        .repartition("text_key")
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy("text_key", "rank").orderBy("number")
            ),
        )
        .filter(F.col("length") >= get_pattern_attr("min_length"))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumns(
            {
                "kind": get_pattern_attr("name"),
                "role": get_pattern_attr("role"),
                "is_weak": get_pattern_attr("is_weak"),
            }
        )
        .withColumn("scope", F.count_if(is_break).over(text_window))
        .withColumn(
            "covered_to",
            F.max(
                F.when(~F.col("is_weak") & ~is_break, F.col("end")).otherwise(0)
            ).over(text_window),
        )
        .filter(~is_break & F.expr("NOT is_weak OR end > covered_to"))
        .select(
            "text_key",
            "scope",
            "rank",
            "kind",
            "role",
            "is_weak",
            "lead",
            "start",
            "end",
        )
    )


def _find_matches(text: Column, pattern: SecretPattern, rank: int) -> Column:
    """Return each match's prefix length, value length and end offset relative to the end of the previous match.

    Spark has no function that lists match positions, so they are derived from a cumulative sum of these offsets.
    """
    regex = f"{pattern.lead}({pattern.value})"
    segments = F.arrays_zip(
        F.split(text, regex).alias("gap"),
        F.regexp_extract_all(text, F.lit(regex), 0).alias("whole"),
        F.regexp_extract_all(text, F.lit(regex), 1).alias("value"),
    )

    def build_match_struct(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["whole"])).alias("advance"),
            F.length(segment["value"]).alias("length"),
            (F.length(segment["whole"]) - F.length(segment["value"])).alias("lead"),
        )

    matches = F.transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        build_match_struct,
    )
    return F.when(text.rlike(regex), matches).otherwise(F.array())


def _join_nearby_complements(
    weak_matches: DataFrame, candidates: DataFrame, reach: int
) -> DataFrame:
    """Return weak matches within `reach` of a complement in the same scope, using a binned interval join.

    The bin size is `reach`. Candidates in each bin are pre-aggregated into one interval per side (secret or
    non-secret), which avoids a pairwise explosion on credential-dense text. The result is still exact because
    no gap in that interval can contain a span padded by `reach`.
    """

    def explode_bins(lower: Column, upper: Column) -> Column:
        return F.explode(F.sequence(F.floor(lower / reach), F.floor(upper / reach)))

    start = F.col("start")
    end = F.col("end")
    is_secret = F.col("role") == SECRET
    join_keys = ["text_key", "scope", "bin", "secret_side"]
    complement_bounds = (
        candidates.withColumns(
            {"bin": explode_bins(start, end), "secret_side": is_secret}
        )
        .groupBy(*join_keys)
        .agg(F.min("start").alias("offered_from"), F.max("end").alias("offered_to"))
    )
    return (
        weak_matches.withColumns(
            {"bin": explode_bins(start - reach, end + reach), "secret_side": ~is_secret}
        )
        .join(complement_bounds, join_keys)
        .filter(
            (F.col("offered_from") <= end + reach)
            & (F.col("offered_to") >= start - reach)
        )
        .select(*weak_matches.columns)
        .distinct()
    )


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Concatenate the segments of `text` outside all spans, separated by `marker`.

    With starts and ends sorted independently, each gap lies between one end and the next start. Segments are
    sliced from the UTF-32 encoding, whose fixed width allows random access without scanning the preceding text.
    """
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long")).alias(
            "start"
        ),
        F.array_append(F.sort_array(spans["start"]), F.length(text).cast("long")).alias(
            "end"
        ),
    )
    valid_gaps = F.filter(
        gaps,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == F.size(spans)),
    )

    def slice_text(utf32: Column, gap: Column) -> Column:
        byte_pos = 4 * gap["start"] + 1
        n_bytes = 4 * (gap["end"] - gap["start"])
        # Prepend a byte order mark so the decoder strips it instead of a leading U+FEFF in the text itself.
        return F.decode(
            F.concat(
                F.lit(b"\0\0\xfe\xff"),
                utf32.substr(byte_pos.cast("int"), n_bytes.cast("int")),
            ),
            "UTF-32",
        )

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.array_join(
            F.transform(valid_gaps, lambda gap: slice_text(utf32, gap)), marker
        ),
    )
