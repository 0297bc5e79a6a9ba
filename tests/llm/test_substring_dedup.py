import hashlib
import random

import pytest

from bloomtide.llm.reports import repeated_passage_report
from bloomtide.llm.substring_dedup import remove_repeated_passages
from bloomtide.operators.joins import BROADCAST_LIMIT_SETTING
from bloomtide.session import scoped_settings
from tests.llm.corpora import make_documents, edge_case_rows, text, split_words
from tests.support import assert_rows, load


def deduplicate_brute_force(rows, width=50):
    """Yield each document's ID, word count and remaining words, using an in-memory index of all n-grams."""
    tokenized = [(doc_id, split_words(content)) for doc_id, content in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - width + 1):
            first_doc_by_ngram.setdefault(
                " ".join(words[start : start + width]), doc_id
            )
    for doc_id, words in tokenized:
        removed_positions = set()
        for start in range(len(words) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[" ".join(words[start : start + width])] < doc_id
            ):
                removed_positions.update(range(start, start + width))
        yield doc_id, len(words), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, width, partitions):
    results = remove_repeated_passages(
        make_documents(spark, rows, partitions), width
    ).collect()
    expected = [
        (doc_id, count - len(remaining), remaining)
        for doc_id, count, remaining in deduplicate_brute_force(rows, width)
    ]
    assert_rows(
        [(row.doc_id, row.n_removed, split_words(row.remaining)) for row in results],
        expected,
    )
    assert any(row.n_removed for row in results)


def test_detects_passages_at_any_offset_and_enforces_min_length(spark):
    rows = edge_case_rows()
    for offset in range(27):
        for length in (49, 50, 51):
            passage = text((offset, length), length)
            doc_id = 200 * offset + 2 * length
            rows.append((doc_id, f"{text(('before', doc_id), offset)} {passage} end"))
            rows.append(
                (
                    doc_id + 1,
                    f"{text(('other', doc_id), 7 * offset % 31)} {passage} {text(doc_id, offset % 3)}",
                )
            )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_matches_brute_force(spark, rows, 50, partitions=5)


@pytest.mark.parametrize(("width", "partitions"), [(6, 1), (7, 8), (8, 8)])
def test_removes_overlapping_repeats_from_multiple_sources(spark, width, partitions):
    rng = random.Random(width)
    rows = [
        (rng.randrange(150), text((width, i), rng.randrange(70), vocabulary=4))
        for i in range(200)
    ]
    with scoped_settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        },
    ):
        assert_matches_brute_force(spark, rows, width, partitions)


def test_merges_repeat_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d"), (2, "c d e f"), (3, "x\n\ny a\tb c d e f\nz  c d e")]
    (result,) = (
        remove_repeated_passages(make_documents(spark, rows), 3)
        .filter("doc_id = 3")
        .collect()
    )
    assert (result.repeats, result.remaining) == ([(2, 8), (9, 12)], "x\n\ny z  ")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in load(sample_dir("sf0.01"), "documents")
    ]
    expected = [
        (
            doc_id,
            count,
            count - len(remaining),
            hashlib.sha256(" ".join(remaining).encode()).hexdigest(),
        )
        for doc_id, count, remaining in deduplicate_brute_force(rows)
    ]
    assert_rows(
        repeated_passage_report(spark, sample_dir("sf0.01")).drop("repeats"), expected
    )
