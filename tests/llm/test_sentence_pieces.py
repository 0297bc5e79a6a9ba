import gc
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from bloomtide.llm.reports import piece_report
from bloomtide.llm.sentence_pieces import (
    DEFAULT_MODEL_NAME,
    PieceCodec,
    encode_documents,
    load_piece_model,
    make_piece_decoder,
)
from bloomtide.llm.viterbi import StreamingViterbi, Vocabulary
from tests.llm.corpora import make_documents, edge_case_rows, text
from tests.support import assert_rows, load

FRAGMENTS = [
    "a",
    "e",
    "the",
    "ing",
    "tion",
    " ",
    "    ",
    "\n",
    "\t",
    "-",
    "=",
    ".",
    "é",
    "梦",
    "😀",
    "\x00",
    "<s>",
    "▁",
]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(load_piece_model())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_codec_matches_sentencepiece(codec, library, contents):
    ids = codec.encode(pa.array(contents))
    assert ids.to_pylist() == library.encode(contents)
    assert codec.decode(ids).to_pylist() == [
        content.replace("▁", " ") for content in contents
    ]


@pytest.mark.parametrize(
    "unit",
    ["a", " ", "-", "ab", text("run on", 200).replace(" ", "")],
    ids=lambda unit: unit[:2],
)
def test_streaming_viterbi_commits_ids_incrementally(library, unit):
    viterbi = StreamingViterbi(
        Vocabulary(*load_piece_model().vocabulary), remembered_steps=50
    )
    content = (unit * 1000)[:1000]
    committed_ids = []
    window = None
    for char in f" {content}":
        window = viterbi.feed(char, committed_ids, window)
        assert len(window.text) <= 48
    assert [*committed_ids, *viterbi.flush(window)] == library.encode(content)


def test_streaming_viterbi_has_no_reference_cycles():
    viterbi = StreamingViterbi(Vocabulary(*load_piece_model().vocabulary))
    viterbi.encode(text("garbage", 500))
    gc.collect()
    del viterbi
    assert gc.collect() == 0


def test_unigram_model_selects_most_probable_segmentation(model_file, tmp_path):
    """Use the BPE vocabulary with random log probabilities, no byte fallback and collapsed whitespace."""
    model = ModelProto.FromString(model_file.read_bytes())
    rng = random.Random(1)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model.trainer_spec.UNIGRAM,
        False,
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]
    for piece in model.pieces[3:]:
        piece.score = -rng.uniform(4, 12)
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    contents = [
        "  The   internationalisation of flower auctions ",
        "a\x01\x02b\x01",
        "\x01",
        "",
        "délégation 梦",
    ]
    reference = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    codec = PieceCodec(load_piece_model(str(tmp_path / "unigram.model")))
    assert codec.encode(pa.array(contents)).to_pylist() == reference.encode(contents)


def test_encodes_edge_cases_and_flags_lossy_round_trips(spark, library):
    rows = [*edge_case_rows(), (1, "a▁b")]
    encoded_df = encode_documents(make_documents(spark, rows), load_piece_model())
    expected = [
        (doc_id, library.encode(content or ""), doc_id != 1) for doc_id, content in rows
    ]
    assert_rows(encoded_df.select("doc_id", "ids", "round_trip"), expected)
    assert (
        encode_documents(make_documents(spark, []), load_piece_model()).collect() == []
    )


def test_decoder_handles_null_special_and_invalid_ids(spark, library):
    word_ids = library.encode("rose")
    cases = [
        (None, ""),
        ([], ""),
        ([1, *word_ids, None, -1, 10**6, 2], "rose"),
        ([3 + 0xFF], "�"),
    ]
    df = spark.createDataFrame(cases, "ids array<int>, wanted string")
    assert_rows(
        df.select("ids", make_piece_decoder(spark, load_piece_model())("ids")), cases
    )


def test_report_matches_sentencepiece_ids(spark, sample_dir, library):
    encoded = [
        (row["doc_id"], library.encode(row["text"]))
        for row in load(sample_dir("sf0.001"), "documents")
    ]
    assert_rows(
        piece_report(spark, sample_dir("sf0.001")),
        [(doc_id, ids, len(ids), True) for doc_id, ids in encoded],
    )
