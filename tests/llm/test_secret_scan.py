"""Tests for secret scanning. All credentials here are synthetic."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.llm import queries
from stationflow.llm.corpus import read_table
from stationflow.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_text
from tests.build import collect_sorted_rows
from tests.llm import corpora

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
RULES = [(ASSIGNMENT_PATTERN, 2, 12), ("AKIA[A-Z0-9]+", 0, 18), ("[0-9a-f]+", 0, 16)]
FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    "AKIA",
    "0123abcd",
    "ABCDEFG",
    "😀",
    " ",
]


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    spans = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [(PATTERN_KINDS[kind_index], start, end) for start, kind_index, end in spans]


def find_named_literals(text: str) -> list[tuple[str, str]]:
    return [
        (finding.name, text[finding.start : finding.end])
        for finding in scan_text(text)
        if finding.name
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_findings_equal_length_filtered_regex_matches(text):
    assert [
        finding[:3] for finding in scan_text(text) if finding.kind != "literal"
    ] == find_pattern_spans(text)


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ('db_password = "k9!Tz#4mQ"', "db_password"),
        ("const clientSecret: string = 'k9!Tz#4mQ';", "clientSecret"),
        ("apiKey := `k9!Tz#4mQ`", "apiKey"),
        ('{"user": "ann", "auth_token": "k9!Tz#4mQ"}', "auth_token"),
        ("database:\n  passphrase: k9!Tz#4mQ\n  port: 5432", "passphrase"),
        ("export DB_PWD=k9!Tz#4mQ", "DB_PWD"),
        ("run --user=ann --password=k9!Tz#4mQ now", "password"),
        ("settings['private_key'] = ('k9!Tz#4mQ')", "private_key"),
        ("$options = ['pass' => 'k9!Tz#4mQ'];", "pass"),
        ('#define WIFI_PASSWORD "k9!Tz#4mQ"', "WIFI_PASSWORD"),
        ("<db><password>k9!Tz#4mQ</password></db>", "password"),
        ('dsn = "Server=db;Password=k9!Tz#4mQ;Pooling=true"', "Password"),
        ("see https://example.org/feed?access_token=k9!Tz#4mQ&page=2", "access_token"),
        ('Note: secret = """k9!Tz#4mQ"""', "secret"),
    ],
)
def test_extracts_name_and_literal_from_each_syntax(text, name):
    assert find_named_literals(text) == [(name, "k9!Tz#4mQ")]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a = "Zq8!vv2-Lm"\nb = a\npassword = b', ["Zq8!vv2-Lm"]),
        (
            'a = "Zq8!"\nb = "v2Lm"\nc = "Ab1!"\npassword = a + b + "77x"',
            ["Zq8!", "v2Lm", "77x"],
        ),
        ('a = "Old-value-1"\na = "New-value-2"\npassword = a', ["New-value-2"]),
        ("RAW=Zq8-vv2-Lm4\npassword=${RAW}", ["Zq8-vv2-Lm4"]),
        ('raw = "Zq8-vv2-Lm4"\npassword = f"v1.{raw}"', ["Zq8-vv2-Lm4", "v1."]),
    ],
)
def test_propagates_constants_to_sensitive_names(text, expected):
    assert find_named_literals(text) == [("password", literal) for literal in expected]


@pytest.mark.parametrize(
    "text",
    [
        'title = "k9!Tz#4mQ-long"',
        'password_file = "/etc/app/pw.txt"',
        'password = os.environ["DB_PASSWORD_1"]',
        "password = read_password()",
        "password = user_input",
        'password = "changeme"',
        "password: ${DB_PASSWORD}",
        'if password == "k9!Tz#4mQ":',
        "Here is the secret: patience.",
    ],
)
def test_ignores_harmless_assignments(text):
    assert find_named_literals(text) == []


@pytest.mark.parametrize(
    "unit", ["a=", "a:", 'a="', "a = a + a\n", "x", "a: b ", "'", "<a>", "a=("]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    scan_text("k=1 " + unit * 40_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_and_secret_at_end_of_long_text(spark):
    long_text = corpora.generate_text(1, 50_000) + " token=0123456789abcdef"
    base_df = corpora.documents(
        spark, [*corpora.generate_edge_case_rows(), (7, long_text)]
    )
    docs_df = corpora.with_conflicting_columns(base_df)
    scanned_df = find_secrets(docs_df)
    assert (
        scanned_df.count() == docs_df.count()
        and "Exchange" not in corpora.get_executed_plan(scanned_df)
    )
    actual = collect_sorted_rows(
        scanned_df.filter("size(secrets) > 0"), "doc_id", "secrets.kind", "secrets.end"
    )
    assert actual == [(7, ["assign", "hex", "literal"], [len(long_text)] * 3)]
    corpora.assert_conflicting_columns_preserved(scanned_df)
    assert find_secrets(docs_df.limit(0)).isEmpty()


def test_query_counts_and_hashes_pattern_matches(spark, medium_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    ):
        spans = find_pattern_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert (
        collect_sorted_rows(queries.secret_findings(spark, medium_dir).drop("spans"))
        == expected
    )
    assert any(row[1] for row in expected)
