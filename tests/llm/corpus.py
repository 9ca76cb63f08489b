"""Synthetic documents and pure Python reference implementations of the corpus operators."""

import random
import re
import string
from collections import Counter

# Names that collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = "row key node size score taken kept component spans count range stream page _salt text_key `a.b`".split()
EDGE_CASE_SCHEMA = (
    "doc_id long, text string, source string, n_chars long, extras map<string,int>, "
    + ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
)
TEXT_SCHEMA = "doc_id long, text string"


def generate_text(seed, n_words, words_per_line=12):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeinorstuéß", k=rng.randint(2, 7))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "."
        for start in range(0, n_words, words_per_line)
    )


def edge_case_rows():
    texts = [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b"),
        (4, "one"),
        (5, "ONE"),
        (6, "\ufeffÉ\u00a0x \x00 \x01 \U00010400\x1c ΟΔΟΣ e\u0301 it's 12  \n\n"),
        (7, generate_text(1, 30_000)),
        (8, "x" * 70_000),
        (9, generate_text(2, 80)),
        (9, generate_text(2, 80)),
        (10, generate_text(2, 80)),
        (None, generate_text(3, 80)),
        (None, None),
        (-(2**63), generate_text(4, 60)),
        (2**63 - 1, generate_text(5, 60)),
    ]
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "source": [None, "b", "a"][index % 3],
            "extras": [("k", 1)],
            "row": "mine",
        }
        for index, (doc_id, text) in enumerate(texts)
    ]


def edge_case_texts():
    return [(row["doc_id"], row["text"]) for row in edge_case_rows()]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def connected_components(edges):
    """Map each node in the edge list to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        if components.setdefault(src, {src}) is not components.setdefault(dst, {dst}):
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(docs):
    shingle_sets = [(doc_id, make_shingles(text)) for doc_id, text in docs]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    roots = connected_components(
        (left_id, right_id)
        for index, (left_id, a) in enumerate(candidates)
        for right_id, b in candidates[:index]
        if 100 * (n_shared := len(a & b)) >= 75 * (len(a) + len(b) - n_shared)
    )
    return [
        (key, len(shingles), roots.get(key, key), roots.get(key, key) == key)
        for key, shingles in shingle_sets
    ]


def compute_text_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
