import zlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bloomtide.llm.language_id import (
    SEGMENT_BYTES,
    count_phrases,
    fit_language_model,
    identify_languages,
    pack_automaton,
)
from bloomtide.llm.reports import language_report
from bloomtide.llm.words import utf8_bytes
from tests.llm.corpora import make_documents, edge_case_rows, text
from tests.support import load


def count_phrases_brute_force(content: bytes, sample: bytes) -> int:
    num_phrases, start = 0, 0
    while start < len(content):
        end = start + 1
        while (
            end < len(content)
            and end % SEGMENT_BYTES
            and content[start : end + 1] in sample
        ):
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@settings(deadline=None, max_examples=60)
@given(
    st.text("abé ", max_size=60),
    st.lists(st.text("abcé ", max_size=40), min_size=1, max_size=4),
)
def test_automaton_phrase_counts_match_greedy_longest_match_parse(sample, contents):
    contents = [*contents, contents[0] * 40]
    counts = count_phrases(
        *utf8_bytes(pa.array(contents)), [pack_automaton(sample.encode())]
    )
    assert counts[:, 0].tolist() == [
        count_phrases_brute_force(content.encode(), sample.encode())
        for content in contents
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in load(sample_dir("sf0.01"), "documents")
    }
    report = language_report(spark, sample_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in report) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in report
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in report if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_prediction_uses_full_text_and_does_not_favor_small_samples(spark):
    greek = text("greek", 3000).translate(str.maketrans("klmnopqrstu", "αβγδεζηθικλ"))
    training_rows = [
        (1, text("latin", 3000)),
        (2, greek),
        (3, "k"),
        (4, greek),
        (5, "123"),
        (6, greek),
    ]
    model = fit_language_model(
        make_documents(
            spark, training_rows, lang=["la", "el", "tiny", None, "digits", "twin"]
        )
    )
    assert model.languages == ["el", "la", "tiny", "twin"]

    rows = [
        *edge_case_rows(),
        (1, f"{text('opening', 300)} {greek.upper()}"),
        (2, "12 + 34"),
    ]
    predictions = identify_languages(make_documents(spark, rows), model).collect()
    assert len(predictions) == len(rows)
    by_id = {row.doc_id: (row.lang_pred, round(row.score, 2)) for row in predictions}
    assert by_id[1] == ("el", 0.5)
    assert by_id[9007] == ("la", 1.0)
    assert by_id[2] == by_id[9001] == by_id[9002] == by_id[9003] == ("und", 0.0)


def test_training_sample_is_bounded_and_independent_of_ids_and_row_order(spark):
    rows = [(doc_id, text(doc_id, 400)) for doc_id in range(20)]
    renumbered = [(-doc_id, content) for doc_id, content in reversed(rows)]
    model_a = fit_language_model(
        make_documents(spark, rows, lang=["la"] * 20), sample_chars=2048
    )
    model_b = fit_language_model(
        make_documents(spark, renumbered, partitions=1, lang=["la"] * 20),
        total_chars=2048,
    )
    assert model_a.sample_bytes[0] <= 2048 + 8
    assert model_a.automata[0].tolist() == model_b.automata[0].tolist()


def test_empty_model_predicts_undetermined(spark):
    model = fit_language_model(make_documents(spark, [], lang=[]))
    assert identify_languages(make_documents(spark, []), model).count() == 0
    assert identify_languages(make_documents(spark, [(1, "words")]), model).first()[
        1:3
    ] == ("und", 0.0)
