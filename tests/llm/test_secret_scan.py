"""Test detected credential spans against a brute-force, all-pairs scan. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from formbook.llm.queries import secret_findings
from formbook.llm.secret_scan import (
    SECRET_PATTERNS,
    SCOPE_BREAK,
    SECRET,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import TEXT_SCHEMA, edge_case_texts, uses_python_udf
from tests.support import assert_same_rows, make_table, read_rows

ACCESS = "AKIA" + "MADEUP00" * 2
KEY = "MadeUp/Key" * 4
HEX = "0123456789abcdef"
HIGH_CONFIDENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_high_confidence_spans(text, whole=False):
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, (pattern, group, min_length) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_expected_spans(text, max_distance):
    high_confidence = find_high_confidence_spans(text)
    is_secret = {pattern.name: pattern.role == SECRET for pattern in SECRET_PATTERNS}
    low_confidence = [
        (pattern.name, *match.span(1))
        for pattern in SECRET_PATTERNS
        for match in re.finditer(f"{pattern.lead}({pattern.value})", text, re.ASCII)
        if pattern.is_weak
        and not any(
            start <= match.start(1) and match.end(1) <= end
            for _, start, end in high_confidence
        )
    ]
    scope_breaks = [match.start() for match in re.finditer(SCOPE_BREAK.value, text)]

    def is_credential_pair(span, other):
        crosses_scope = any(
            min(span[1], other[1]) < pos <= max(span[1], other[1])
            for pos in scope_breaks
        )
        distance = max(span[1], other[1]) - min(span[2], other[2])
        return (
            is_secret[span[0]] != is_secret[other[0]]
            and distance <= max_distance
            and not crosses_scope
        )

    paired = [
        span
        for span in low_confidence
        if any(
            is_credential_pair(span, other)
            for other in high_confidence + low_confidence
        )
    ]
    return sorted(high_confidence + paired, key=lambda span: span[1])


def collect_detected_spans(docs, **options):
    return [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in find_secrets(docs, **options).collect()
    ]


def test_low_confidence_matches_require_nearby_counterpart_in_same_scope(spark):
    cases = {
        KEY: [],
        f"{ACCESS} {KEY}": ["access", "key"],
        f"{ACCESS}\n\n{KEY}": ["access"],
        f"{ACCESS}\n[other]\n{KEY}": ["access"],
        f"{KEY}{' ' * 300}{ACCESS}": ["key", "access"],
        f"{KEY}{' ' * 301}{ACCESS}": ["access"],
        "user=ann host=db.example": [],
        "user=ann pwd=tiny": ["account", "password"],
        "postgres://ann:tiny@db.example:5432/x": ["url_password", "url_host"],
        f"client_id={HEX}": ["hex"],
        "token=secret: notreportedatall": [],
    }
    results = sorted(
        collect_detected_spans(make_table(spark, enumerate(cases), TEXT_SCHEMA))
    )
    assert [[kind for kind, _, _ in spans] for _, spans in results] == list(
        cases.values()
    )


@pytest.mark.usefixtures("tiny_limits")
def test_spans_and_redaction_match_reference_on_random_input(spark):
    fragments = [
        ACCESS,
        KEY,
        HEX,
        "AKIA12",
        "Token",
        "secret",
        "PWD",
        "apikey'",
        "user",
        "host",
        " = ",
        ":",
        "=",
        '"',
    ]
    fragments += [
        "a://b:c@d.e",
        " ",
        " ",
        "\n",
        "\n\n",
        "\U00010400",
        "\ufeff",
        "abcdefghijkl",
        "\u212a",
        "." * 15,
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=length))
        for length in [*range(60), *range(60), 2000]
    ]
    docs = make_table(spark, enumerate(texts), TEXT_SCHEMA)
    expected = [find_expected_spans(text, 20) for text in texts]
    assert_same_rows(collect_detected_spans(docs, reach=20), enumerate(expected))

    def redact(text, spans):
        covered = {pos for _, start, end in spans for pos in range(start, end)}
        return re.sub(
            "#+",
            "#",
            "".join("#" if pos in covered else char for pos, char in enumerate(text)),
        )

    assert_same_rows(
        redact_secrets(docs, reach=20, marker="#"),
        enumerate(map(redact, texts, expected)),
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    docs_with_secrets = odd_docs.selectExpr(
        "* EXCEPT (text)", f"concat(text, ' {ACCESS}') AS text"
    )
    expected = [
        (key, [] if text is None else find_high_confidence_spans(f"{text} {ACCESS}"))
        for key, text in edge_case_texts()
    ]
    assert_same_rows(collect_detected_spans(docs_with_secrets), expected)
    redacted_df = redact_secrets(docs_with_secrets)
    assert redacted_df.dtypes == docs_with_secrets.dtypes and not uses_python_udf(
        redacted_df
    )
    expected = [
        (key, None if text is None else f"{text} <redacted>")
        for key, text in edge_case_texts()
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert find_secrets(no_docs).isEmpty()


def test_query_counts_and_hashes_high_confidence_spans_without_python_udfs(
    spark, medium_dir
):
    def summarise(spans):
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return (
            *[sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_RULES],
            hashlib.sha256(serialised.encode()).hexdigest(),
        )

    result_df = secret_findings(spark, medium_dir)
    docs = read_rows(medium_dir, "documents")
    expected = [
        (row["doc_id"], *summarise(find_high_confidence_spans(row["text"], whole=True)))
        for row in docs
    ]
    assert_same_rows(result_df.drop("spans"), expected)
    assert not uses_python_udf(result_df)


def test_query_assignment_span_covers_name_and_value(spark, tmp_path):
    texts = [(1, f"\U00010400 Token = '{HEX}' {ACCESS} secret=short")]
    make_table(spark, texts, TEXT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    [result] = secret_findings(spark, str(tmp_path)).collect()
    high_confidence = "assign:2:27,hex:11:27,access:29:49"
    assert result == (
        1,
        1,
        1,
        1,
        hashlib.sha256(high_confidence.encode()).hexdigest(),
        f"{high_confidence},password:57:62",
    )
