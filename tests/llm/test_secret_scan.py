"""Test secret candidate detection and the random forest filter. All credentials here are fake."""

import json
import random
import re
import string
from dataclasses import asdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.secret_scan import (
    SecretFilter,
    build_corpus_dictionary,
    find_candidates,
    fit_secret_filter,
    scan_secrets,
)

FILE_COLUMNS = "doc_id text source"
WORDS = ["river", "stone", "green", "house", "light", "table", "north", "paper"]


def generate_snippets(seed, count):
    """Yield secrets (even IDs) and false positives (odd IDs) that differ in a single attribute."""
    rng = random.Random(seed)
    for doc_id in range(count):
        name, path = "api_key", "deploy/live.env"
        value = "".join(rng.choices(string.ascii_lowercase, k=20))
        if doc_id % 8 == 1:
            name = "checksum"
        elif doc_id % 8 == 3:
            path = "tests/fixture.env"
        elif doc_id % 8 == 5:
            value = "".join(rng.choices(WORDS, k=4))
        elif doc_id % 8 == 7:
            value = "".join(letter * 5 for letter in value[:4])
        yield doc_id, f'{generate_text(rng, 5)} {name} = "{value}" {generate_text(rng, 3)}', path


@pytest.fixture(scope="module")
def model(spark):
    candidates_df = find_candidates(
        table(spark, list(generate_snippets(0, 800)), FILE_COLUMNS)
    )
    return fit_secret_filter(
        candidates_df.withColumn("is_secret", F.col("doc_id") % 2 == 0), WORDS
    )


def test_finds_candidates_with_start_offsets(spark):
    key = "QUJD" * 16 + "\nREVG"
    values = ["ghp_0a1B2c3D4e5F6g7H8i9J", "s3cr3t!pw", "hunter2hunter2", key]
    text = (
        f"🙂 see https://a.example/b and {values[0]}, db://admin:{values[1]}@host "
        f"incomprehensibilities\npassword = '{values[2]}'\n"
        f"-----BEGIN PRIVATE KEY-----\n{key}\n-----END PRIVATE KEY-----"
    )
    candidates = find_candidates(
        table(spark, [(1, text, None)], FILE_COLUMNS)
    ).collect()
    assert to_multiset((row.start, row.value) for row in candidates) == to_multiset(
        (text.index(v), v) for v in values
    )


@pytest.mark.parametrize(
    "setting, shortest",
    [
        ("-----BEGIN PRIVATE KEY-----\n{}", "QU\n" + "J" * 37),
        ("db://admin:{}@h", "abcdef"),
        ("key={}", "abcdefgh"),
        ("key: '{}'", "abcdefgh"),
        ("{}", "abcdefghijklmno1"),
    ],
)
def test_each_pattern_enforces_minimum_length(spark, setting, shortest):
    rows = [
        (1, setting.format(shortest), None),
        (2, setting.format(shortest[1:]), None),
    ]
    candidates = find_candidates(table(spark, rows, FILE_COLUMNS)).collect()
    assert [(row.doc_id, row.value) for row in candidates] == [(1, shortest)]


def test_model_rejects_false_positives_in_held_out_data(spark, model):
    restored_model = SecretFilter(**json.loads(json.dumps(asdict(model))))
    findings = scan_secrets(
        table(spark, list(generate_snippets(1, 400)), FILE_COLUMNS), restored_model
    ).collect()
    assert len(findings) == 400
    for scenario in range(8):
        correct = [
            row.is_secret == (scenario % 2 == 0)
            for row in findings
            if row.doc_id % 8 == scenario
        ]
        assert sum(correct) >= 0.94 * len(correct)


def test_fully_scans_edge_cases_and_long_texts_without_python_udfs(spark, model):
    line = 'api_key = "qzjxkvbwpfmgyhdcrtln"\n'
    filler = generate_text(random.Random(2), 50_000) + " "
    rows = (
        [(*row, None) for row in EDGE_CASE_ROWS]
        + [(None, line, "a")]
        + [(1, line, None)] * 2
    )
    rows += [(2, filler + line * 2000, "deploy/live.env"), (3, "a1" * 50_000, "blob")]
    findings_df = scan_secrets(
        with_conflicting_columns(table(spark, rows, FILE_COLUMNS)), model
    )
    expected_offsets = [(2, len(filler) + 11 + len(line) * i) for i in range(2000)]
    findings = findings_df.collect()
    expected_offsets += [(None, 11), (1, 11), (3, 0)]
    assert to_multiset((row.doc_id, row.start) for row in findings) == to_multiset(
        expected_offsets
    )
    assert all(row.is_secret for row in findings if row.doc_id == 2)
    assert not re.search(
        "Python|Arrow", findings_df._jdf.queryExecution().executedPlan().toString()
    )


def test_dictionary_counts_words_across_all_documents(spark):
    docs_df = table(
        spark, [(1, "Stone stone, river to naïve"), (2, None), (3, "RIVER stone house")]
    )
    assert build_corpus_dictionary(docs_df, 2) == ["stone", "river"]


def test_empty_input_returns_no_findings_and_fails_training(spark, model):
    empty_df = table(spark, [], FILE_COLUMNS)
    assert scan_secrets(empty_df, model).collect() == []
    with pytest.raises(ValueError, match="both"):
        fit_secret_filter(
            find_candidates(empty_df).withColumn("is_secret", F.lit(True))
        )
