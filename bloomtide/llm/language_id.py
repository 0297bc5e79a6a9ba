"""Language identification by cross parsing (Ziv and Merhav, 1993).

Greedy longest-match parsing splits a text into the fewest phrases that each occur in a language's
sample text. The phrase count multiplied by the bits needed to encode one phrase estimates the
cross entropy of the text under that language.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomtide.llm.documents import add_row_keys
from bloomtide.llm.words import make_text_udf, lengths_to_offsets, utf8_bytes
from bloomtide.operators.joins import join_lookup, checkpoint_and_measure
from bloomtide.operators.rows import top_n_per_key

UNDETERMINED = "und"

PASSAGE_CHARS = 256
SEGMENT_BYTES = 512

# A state must fit in 23 bits of a transition, even if every character takes four bytes.
_MAX_SAMPLE_LENGTH = 250_000
_SPACE = ord(" ")
_PADDING = 0xFF
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "bits_per_byte": pa.float64()}
)


class LanguageModel(NamedTuple):
    """The packed suffix automaton and sample size for each language, in alphabetical order of language."""

    languages: list[str]
    automata: list[np.ndarray]
    sample_bytes: list[int]


def normalise_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse runs of ASCII non-letters to one space, and return UTF-8 bytes and offsets."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    keep_indices = np.flatnonzero(is_letter | follows_letter[:-1])
    return np.where(is_letter, data, np.uint8(_SPACE))[keep_indices], np.searchsorted(
        keep_indices, offsets
    )


def _build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the transitions of the minimal suffix automaton. Paths from state 0 are the substrings of ``sample``."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0
    for symbol in sample:
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last_state] = next_state = transitions[state][symbol]
        if max_lengths[next_state] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[next_state] = suffix_links[last_state] = clone
            while state >= 0 and transitions[state].get(symbol) == next_state:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def pack_automaton(sample: bytes) -> np.ndarray:
    """Build the suffix automaton and pack its transition table into one array using row displacement.

    A state is the offset of its row. Entry ``state + symbol`` holds ``next_state << 8 | symbol`` if the
    transition exists. State 1 is the start state, and state 0 has no transitions.
    """
    transitions = _build_suffix_automaton(sample)
    offsets = []
    offset = 0
    occupied_mask = 0
    for row in transitions:
        row_mask = sum(1 << symbol for symbol in row)
        offset = offset + 1
        occupied_mask = occupied_mask >> 1
        while occupied_mask & row_mask:
            offset = offset + 1
            occupied_mask = occupied_mask >> 1
        occupied_mask |= row_mask
        offsets.append(offset)
    packed_table = np.zeros(offset + 256, np.int32)
    for offset, row in zip(offsets, transitions, strict=True):
        for symbol, next_state in row.items():
            packed_table[offset + symbol] = offsets[next_state] << 8 | symbol
    return packed_table


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, automata: list[np.ndarray]
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per automaton.

    A new phrase is also forced every ``SEGMENT_BYTES``. This penalises all languages equally and allows
    each step to be vectorised across all segments of all texts.
    """
    lengths = np.diff(offsets)
    segment_offsets = lengths_to_offsets(-(-lengths // SEGMENT_BYTES))
    padding = np.diff(segment_offsets) * SEGMENT_BYTES - lengths
    text_mask = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([lengths, padding]).ravel(),
    )
    padded = np.full(len(text_mask), _PADDING, np.uint8)
    padded[text_mask] = data
    symbols_by_step = np.ascontiguousarray(padded.reshape(-1, SEGMENT_BYTES).T)

    counts = np.empty((len(lengths), len(automata)), np.int64)
    for lang_index, automaton in enumerate(automata):
        start_row = automaton[1:257]
        restart_transitions = np.where(start_row & 0xFF == np.arange(256), start_row, 0)
        states, phrases_per_segment = np.zeros((2, segment_offsets[-1]), np.int32)
        for symbols in symbols_by_step:
            transitions = automaton.take(states + symbols)
            is_mismatch = transitions.astype(np.uint8) != symbols
            states = (
                transitions
                + is_mismatch * (restart_transitions.take(symbols) - transitions)
            ) >> 8
            phrases_per_segment += is_mismatch
        counts[:, lang_index] = (
            np.diff(lengths_to_offsets(phrases_per_segment)[segment_offsets]) - padding
        )
    return counts


def _fit_language(passages: pa.Table) -> pa.Table:
    sample, _ = normalise_to_bytes(
        pa.array([" ".join(passages.sort_by("place")["passage"].to_pylist())])
    )
    automaton = pack_automaton(sample.tobytes())
    return pa.table(
        {
            "lang": passages["lang"][:1],
            "automaton": [automaton.tobytes()],
            "sample_bytes": [len(sample)],
        }
    )


def fit_language_model(
    labelled_df: DataFrame, sample_chars: int = 128_000, total_chars: int = 4_000_000
) -> LanguageModel:
    """Build a suffix automaton for each non-null ``lang`` from a bounded sample of its ``text``.

    The sample consists of the distinct passages with the lowest hashes across all parts of all texts, so it
    is independent of ids and row order. It is capped at ``sample_chars`` characters or an equal share
    of ``total_chars``, whichever is smaller. The model uses about 20 bytes per sampled byte.
    """
    if sample_chars > _MAX_SAMPLE_LENGTH:
        raise ValueError(f"sample_chars can be at most {_MAX_SAMPLE_LENGTH}")
    texts_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    passage_array = F.regexp_extract_all(
        "text", F.lit(rf"(?s)\p{{L}}.{{0,{PASSAGE_CHARS - 1}}}"), 0
    )
    passages_df = texts_df.select("lang", F.explode(passage_array).alias("passage"))
    lang_stats = checkpoint_and_measure(
        passages_df.groupBy("lang").agg(
            F.approx_count_distinct("passage").alias("available")
        )
    )
    passages_per_lang = max(
        1, min(sample_chars, total_chars // max(lang_stats.count, 1)) // PASSAGE_CHARS
    )

    # Pre-filter by hash so only plausible top-N candidates are shuffled, regardless of a language's size.
    uniform_hash = F.xxhash64("passage") / 2.0**64 + 0.5
    candidates_df = join_lookup(passages_df, lang_stats, ["lang"]).filter(
        uniform_hash * F.col("available") <= 2 * passages_per_lang + 50
    )
    sample_df = top_n_per_key(
        candidates_df.select("lang", "passage").distinct(),
        ["lang"],
        [uniform_hash, "passage"],
        passages_per_lang,
    )

    schema = "lang string, automaton binary, sample_bytes bigint"
    model_rows = sorted(
        sample_df.groupBy("lang").applyInArrow(_fit_language, schema).collect()
    )
    automata = [np.frombuffer(row.automaton, np.int32) for row in model_rows]
    return LanguageModel(
        [row.lang for row in model_rows],
        automata,
        [row.sample_bytes for row in model_rows],
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    if not model.languages:
        return pa.array([(UNDETERMINED, 0.0, None)] * len(texts), _PREDICTION_TYPE)
    data, offsets = normalise_to_bytes(texts)
    bits_per_phrase = np.array([math.log2(size + 256) for size in model.sample_bytes])
    bits = count_phrases(data, offsets, model.automata) * bits_per_phrase
    min_bits = bits.min(axis=1)
    confidence = 1 / np.exp2((min_bits[:, None] - bits) / bits_per_phrase.mean()).sum(
        axis=1
    )
    has_letter = pc.match_substring_regex(texts, r"\pL")
    columns = [
        pc.if_else(
            has_letter,
            pa.array(model.languages).take(bits.argmin(axis=1)),
            UNDETERMINED,
        ),
        pc.if_else(has_letter, confidence, 0.0),
        pc.if_else(has_letter, min_bits / np.maximum(np.diff(offsets), 1), None),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def identify_languages(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language whose sample encodes each document's full text in the fewest bits, without a shuffle.

    A phrase costs the bits needed to encode a sample position or a literal byte, which makes samples of
    different sizes comparable. Returns ``lang_pred``, the estimated ``bits_per_byte``, and ``score``:
    the predicted language's normalised weight, where each additional phrase halves a language's weight.

    Ties are broken alphabetically. Texts that are null or contain no letters get ``und`` with score 0,
    as do all texts if the model is empty. Only the text is used, so ids may be null or duplicated.
    """
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(tuple(model))
    result_type = "lang_pred string, score double, bits_per_byte double"
    predict_udf = make_text_udf(
        lambda texts: _predict_languages(texts, LanguageModel(*broadcast_model.value)),
        result_type,
    )
    return (
        add_row_keys(documents_df)
        .withColumn("found", predict_udf("text"))
        .select("doc_id", "found.*", "document")
    )
