from collections import Counter

import pytest

from bloomtide.llm.quality_rules import QualityLimits, apply_quality_rules
from bloomtide.llm.reports import quality_report
from bloomtide.operators.joins import BROADCAST_LIMIT_SETTING
from bloomtide.session import scoped_settings
from tests.llm.corpora import make_documents, edge_case_rows, text, split_words
from tests.support import assert_rows, load


def compute_expected_metrics(doc_id, content):
    words = split_words(content)
    lines = [line for line in (content or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in content or "")
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_metrics_are_exact_for_edge_cases_and_threshold_boundaries(spark):
    repeated = f"{text('twice', 9)} and {text('twice', 9)}"
    boundary_texts = [
        text(1, 19),
        text(2, 20),
        f"{repeated} {text(3, 40)}",
        f"{repeated} {text(4, 41)}",
        "a\n \n \na\na \n<#é>\r\na",
    ]
    rows = [*edge_case_rows(), *enumerate(boundary_texts)]
    results = apply_quality_rules(make_documents(spark, rows)).collect()
    assert_rows(
        [row[:7] for row in results], [compute_expected_metrics(*row) for row in rows]
    )
    assert all(
        row.kept != row.base_failed and row.cleaned == row.document.text
        for row in results
    )


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_removes_boilerplate_lines_per_host(spark, broadcast_limit):
    body = {n: text(n, 30) for n in range(100)}
    menu = text("menu", 100)
    cases = [
        *(
            ("a", f"{body[n]}\n\n Page  {n}\tof ROSES\r", f"{body[n]}\n", True)
            for n in range(4)
        ),
        *(("b", f"{body[n]}\npage 1 of roses", None, True) for n in range(3)),
        *(("copies", f"{body[0]}\n{body[1]}", None, True) for _ in range(9)),
        *(
            ("large", f"{body[n]}\nhello" if n < 4 else body[n], None, True)
            for n in range(40)
        ),
        (None, f"{menu}\n{body[0]}", body[0], False),
        (None, f"{menu}\nfew words", "few words", False),
        (None, menu, "", False),
        (None, f"{body[1]}\n{menu}\n{body[2]}", f"{body[1]}\n{body[2]}", True),
    ]
    docs_df = make_documents(
        spark,
        [(n, case[1]) for n, case in enumerate(cases)],
        source=[case[0] for case in cases],
    )
    with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        result_df = apply_quality_rules(
            docs_df, limits=QualityLimits(line_documents=3, line_percent=10)
        )
        expected = [
            (n, raw if cleaned is None else cleaned, kept)
            for n, (_, raw, cleaned, kept) in enumerate(cases)
        ]
        assert_rows(result_df.select("doc_id", "cleaned", "kept"), expected)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents(spark, [])).collect() == []


def test_report_matches_expected_metrics_and_keeps_valid_documents(spark, sample_dir):
    report = quality_report(spark, sample_dir("sf0.01")).collect()
    expected = [
        compute_expected_metrics(row["doc_id"], row["text"])
        for row in load(sample_dir("sf0.01"), "documents")
    ]
    assert_rows([row[:7] for row in report], expected)
    assert not any(row.kept and row.base_failed for row in report)
    assert sum(row.kept for row in report) >= 0.98 * sum(
        not row.base_failed for row in report
    )
