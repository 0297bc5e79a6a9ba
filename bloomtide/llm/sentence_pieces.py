"""SentencePiece encoding with a streaming Viterbi search, and decoding back to text.

The ``sentencepiece`` package is used only to parse the model file and apply any normalisation rules.
BPE models produce exactly the same ids as that package. So do unigram models, except when path scores tie.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from bloomtide.llm.documents import add_row_keys
from bloomtide.llm.viterbi import StreamingViterbi, Vocabulary
from bloomtide.llm.words import (
    make_text_array_udf,
    make_text_udf,
    lengths_to_offsets,
    utf8_bytes,
)

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"

# The symbol SentencePiece uses for a space inside a piece.
_SPACE_MARK = "▁"


class PieceModel(NamedTuple):
    """A SentencePiece model's vocabulary, surface bytes per token id, and normalisation settings."""

    vocabulary: tuple
    surfaces: list[bytes]
    space_in_front: bool
    normalisation_rules: bytes | None


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a BPE or unigram model, by default from the ``TOKENIZER_DIR`` directory."""
    model_bytes = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
    ).read_bytes()
    model = ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    if (
        trainer.model_type not in (trainer.BPE, trainer.UNIGRAM)
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "only byte-pair and unigram models with spaces in front of words can be used"
        )

    ids, scores, byte_ids, surfaces = {}, {}, [], []
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == entry.NORMAL:
            piece = entry.piece.replace(_SPACE_MARK, " ")
            ids[piece], scores[piece] = piece_id, entry.score
            surfaces.append(piece.encode())
        elif entry.type == entry.BYTE:
            surfaces.append(bytes([len(byte_ids)]))
            byte_ids.append(piece_id)
        elif entry.type in (entry.CONTROL, entry.UNKNOWN):
            surfaces.append(
                trainer.unk_surface.encode() if entry.type == entry.UNKNOWN else b""
            )
        else:
            raise ValueError(
                f"user-defined and unused pieces such as {entry.piece!r} are not supported"
            )
    vocabulary = Vocabulary(
        ids, scores, trainer.model_type == trainer.BPE, byte_ids, trainer.unk_id
    )
    has_rules = normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces
    return PieceModel(
        tuple(vocabulary),
        surfaces,
        normaliser.add_dummy_prefix,
        model_bytes if has_rules else None,
    )


class PieceCodec:
    """Encodes and decodes Arrow arrays inside a Spark task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._vocabulary = Vocabulary(*model.vocabulary)
        self._search = StreamingViterbi(self._vocabulary)
        self._surfaces = pa.array(model.surfaces)
        self._inside_a_piece = np.zeros((256, 256), bool)
        self._inside_a_piece[:, 0x80:0xC0] = True
        left_bytes, right_bytes = (
            b"".join(piece[part] for piece in model.surfaces)
            for part in (slice(-1), slice(1, None))
        )
        self._inside_a_piece[list(left_bytes), list(right_bytes)] = True

    def _normalise(self, texts: pa.Array) -> pa.Array:
        if self._model.normalisation_rules:
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self._model.normalisation_rules
            )
            texts = pa.array(map(processor.normalize, texts.to_pylist()), pa.string())
        elif self._model.space_in_front:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, _SPACE_MARK, " ")

    def _segments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split between bytes that are never adjacent in a piece, since every path has a token boundary there."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return segments.dictionary_encode(), np.searchsorted(boundaries, offsets)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, running the search once per distinct segment."""
        segments, offsets = self._segments(self._normalise(texts))
        paths = list(map(self._search.encode, segments.dictionary.to_pylist()))
        path_offsets = lengths_to_offsets(np.fromiter(map(len, paths), np.int64))
        encoded_dictionary = pa.ListArray.from_arrays(
            path_offsets, np.fromiter(chain.from_iterable(paths), np.int32)
        )
        encoded_segments = encoded_dictionary.take(segments.indices)
        ids = encoded_segments.values.to_numpy()
        offsets = encoded_segments.offsets.to_numpy()[offsets]
        if not self._vocabulary.byte_ids:
            is_unknown = ids == self._vocabulary.unknown_id
            follows_unknown = np.concatenate([[False], is_unknown])
            follows_unknown[offsets] = False
            keep_mask = ~(is_unknown & follows_unknown[:-1])
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping control ids, nulls and out-of-range ids."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
            ),
            flat_ids,
            None,
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._surfaces.take(valid_ids).fill_null(b"")
            ),
            b"",
        )
        prefix = " " * self._model.space_in_front
        return pa.array(
            [
                raw.decode(errors="replace").removeprefix(prefix)
                for raw in text_bytes.to_pylist()
            ],
            pa.string(),
        )


def _broadcast_codec(
    spark: SparkSession, model: PieceModel
) -> Callable[[], PieceCodec]:
    """Broadcast the model, whose size is bounded by its file. Each worker reuses one codec and its cached state."""
    broadcast = spark.sparkContext.broadcast({"model": tuple(model)})

    def get_codec() -> PieceCodec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = PieceCodec(PieceModel(*broadcast.value["model"]))
        return broadcast.value["codec"]

    return get_codec


def make_piece_encoder(
    spark: SparkSession, model: PieceModel
) -> Callable[[Column], Column]:
    """Return a UDF that encodes a text to token ids. A null or empty text yields an empty array."""
    get_codec = _broadcast_codec(spark, model)
    return make_text_udf(lambda texts: get_codec().encode(texts), "array<int>")


def make_piece_list_encoder(
    spark: SparkSession, model: PieceModel
) -> Callable[[Column], Column]:
    """Return a UDF that encodes each text in an array separately, so that no piece spans two texts."""
    get_codec = _broadcast_codec(spark, model)
    return make_text_array_udf(lambda texts: get_codec().encode(texts), "array<int>")


def make_piece_decoder(
    spark: SparkSession, model: PieceModel
) -> Callable[[Column], Column]:
    """Return a UDF that decodes token ids to text. Null yields an empty string, and invalid UTF-8 yields U+FFFD."""
    get_codec = _broadcast_codec(spark, model)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return decode


def encode_documents(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each full text and check that it round-trips, without a shuffle.

    Returns ``ids``, ``n_tokens`` and ``round_trip``, which is true if the ids decode to the original text. It
    is false only if normalisation changes the text, a character is out of vocabulary, or the text contains
    U+2581, which SentencePiece reads as a space. No BOS or EOS token is added, and a literal "<s>" is ordinary
    text. A null or empty text has no tokens. Only the text is used, so document ids may be null or duplicated.
    """
    get_codec = _broadcast_codec(documents.sparkSession, model)

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(get_codec().decode(ids), texts)], ["ids", "round_trip"]
        )

    encoded_df = add_row_keys(documents).withColumn(
        "coded",
        make_text_udf(encode_and_verify, "ids array<int>, round_trip boolean")("text"),
    )
    n_tokens = F.size("coded.ids").cast("bigint").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "coded.ids", n_tokens, "coded.round_trip", "document"
    )
