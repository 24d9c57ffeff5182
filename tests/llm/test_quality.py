"""Test line filtering rules and document quality metrics."""

import random
import re
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.documents import read_table
from tillhouse.llm.quality import clean_documents
from tillhouse.llm.queries import document_quality

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Synthetic web page lines, mapped to the rule each one fails (None if it passes).
EXPECTED_RULE_BY_LINE = {
    "Home | News | Sport | About us": "navigation",
    "« Back to top »": "navigation",
    "© 2031 Example Press. All rights reserved.": "boilerplate",
    "We use cookies to improve this site.": "boilerplate",
    "Ten things you never knew": "punctuation",
    "BUY!! NOW!! CHEAP$$$ PILLS!!": "punctuation",
    "": None,
    'The miller said, "The river is high this year."': None,
    "川の水位が高い。": None,
    "Prices rose by 5% & more. Nobody knew why": None,
    f"The terms of use were read{', and the council listened at length' * 6}.": None,
}


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    base_failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
        base_failed,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "b ", "a ", "é#\n", "\n", " \r\n", " ", "🙂|"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    texts += ["a " * size for size in range(12)] + [
        generate_text(rng, 50_000) * 2,
        "x\n" * 50_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    metrics_df = clean_documents(with_conflicting_columns(table(spark, rows))).select(
        "doc_id", *METRIC_COLUMNS, "row"
    )
    assert to_multiset(metrics_df.collect()) == to_multiset(
        (doc_id, *reference_metrics(text), "mine") for doc_id, text in rows
    )


def test_removes_failing_lines_and_rejects_heavily_filtered_documents(spark):
    noise = "\n".join(line for line, rule in EXPECTED_RULE_BY_LINE.items() if rule)
    rows = [
        (
            1,
            "\n".join(EXPECTED_RULE_BY_LINE)
            + f"\n{generate_text(random.Random(1), 200)}.",
        ),
        (2, f"{noise}\nThe end."),
    ]
    valid_doc, noisy_doc = (
        clean_documents(table(spark, rows)).orderBy("doc_id").collect()
    )
    expected_failures = [
        (i, rule) for i, rule in enumerate(EXPECTED_RULE_BY_LINE.values()) if rule
    ]
    assert [tuple(line) for line in valid_doc.removed_lines] == expected_failures
    assert valid_doc.clean_text.split("\n")[:-1] == [
        line for line, rule in EXPECTED_RULE_BY_LINE.items() if not rule
    ]
    assert valid_doc.kept and not noisy_doc.kept and not noisy_doc.base_failed


def test_filter_decisions_match_quality_labels(spark, medium_data):
    labels_df = read_table(spark, medium_data, "labels")
    joined_df = document_quality(spark, medium_data).join(labels_df, "doc_id")
    rows = joined_df.filter("NOT base_failed").select("kept", "quality").collect()
    assert sum(kept == quality for kept, quality in rows) >= 0.98 * len(rows)


def test_physical_plan_has_no_shuffle_or_python_udfs(spark, small_data):
    plan = (
        document_quality(spark, small_data)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_empty_input_returns_no_rows(spark):
    assert clean_documents(table(spark, [])).collect() == []
