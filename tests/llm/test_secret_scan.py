"""Tests for secret scanning and redaction. All credentials are fake."""

import hashlib
import random
import re

from bloomtide.llm.reports import secret_report
from bloomtide.llm.secret_scan import scan_secrets
from tests.llm.corpora import make_documents, edge_case_rows
from tests.support import assert_rows, load, physical_plan

ACCESS = "AKIA" + "MADEUP00" * 2
OPAQUE = "madeUp0/" * 5
HEX = "0123abcd" * 4
SECRET_KINDS = ("assign", "access", "hex")


def find_reference_spans(content):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = ((assignment_pattern, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24))
    spans = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, content or "")
        if len(match[group]) >= min_length
    ]
    return [
        (SECRET_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(spans)
    ]


def test_strong_matches_agree_with_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "=",
        "=",
        ": ",
        " ",
        '"',
        "abc",
        "😀",
        "AKIA",
        ACCESS,
        HEX[:12],
        "\n",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(400)]
    rows += [
        *edge_case_rows(),
        *[(None, f"é {HEX}")] * 2,
        (None, HEX),
        (1, f"é {HEX} " * 20_000),
    ]
    results = scan_secrets(make_documents(spark, rows)).collect()
    actual = [
        (
            row.doc_id,
            [tuple(span[:3]) for span in row.spans if span.kind in SECRET_KINDS],
        )
        for row in results
    ]
    assert_rows(
        actual, [(doc_id, find_reference_spans(content)) for doc_id, content in rows]
    )
    assert all(row.redacted == row.document.text for row in results if not row.spans)
    assert not any(find_reference_spans(row.redacted) for row in results)


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        f"{ACCESS} then {OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
        "user=ann pwd=x!y host=db.test": [
            ("account", "user=ann"),
            ("passphrase", "pwd=x!y"),
            ("host", "host=db.test"),
        ],
        "pin: 1234\nsee https://a.test/b": [
            ("passphrase", "pin: 1234"),
            ("url", "https://a.test/b"),
        ],
        "db://ann:pw1@db.test": [("url_login", "ann:pw1")],
        f"user=ann{' ' * 300}pwd=x!y": [
            ("account", "user=ann"),
            ("passphrase", "pwd=x!y"),
        ],
        f"user=ann{' ' * 301}pwd=x!y": [],
        "user=ann\n \npwd=x!y": [],
        "[one]\nuser=ann\n[two]\npwd=x!y": [],
        "user=ann host=db.test": [],
        "pwd=x!y pin=1234": [],
        f"{OPAQUE} https://a.test/b": [],
        f"secret={OPAQUE} uid=77": [
            ("assign", f"secret={OPAQUE}"),
            ("account", "uid=77"),
        ],
        "user=ann": [],
        "pwd=x!y": [],
    }
    for row in scan_secrets(
        make_documents(spark, [(7, content) for content in cases])
    ).collect():
        content = row.document.text
        assert [
            (span.kind, content[span.start : span.end]) for span in row.spans
        ] == cases[content]
        if len(row.spans) > 1:
            assert {span.credential for span in row.spans} == {
                s.start for s in row.spans if s.role == "secret"
            }


def test_report_matches_reference_regexes_without_python_udfs(spark, sample_dir):
    expected = []
    for row in load(sample_dir("sf0.01"), "documents"):
        spans = find_reference_spans(row["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_KINDS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    report_df = secret_report(spark, sample_dir("sf0.01"))
    assert_rows(report_df, expected)
    assert not re.search("Python|Arrow|Pandas", physical_plan(report_df))


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_documents(spark, [])).collect() == []
