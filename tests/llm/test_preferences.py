"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import compress

import pyarrow as pa

from bloomtide.llm.preferences import format_preferences
from bloomtide.llm.sentence_pieces import (
    PieceCodec,
    load_piece_model,
    make_piece_encoder,
    make_piece_list_encoder,
)
from bloomtide.session import scoped_settings

SYSTEM = ("system", "Be brief.")
ASK = ("user", "Which 🌹?")
AGAIN = ("user", "Why?")
GOOD = ("assistant", "Red.")
BAD = ("assistant", "No.")


def table(spark, rows):
    rows = [(*row, "clash", "clash") for row in rows]
    return spark.createDataFrame(
        rows,
        "conv_id long, turn long, role string, text string, side string, pair string",
    )


def make_turn_rows(conversations, step=1):
    return [
        (conv_id, step * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def render_chatml(turns):
    return "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
    )


def render_assistant_turns(turns):
    return [f"{content}<|im_end|>\n" for role, content in turns if role == "assistant"]


def test_prompt_is_common_prefix_and_loss_mask_selects_only_assistant_turns(spark):
    cases = {
        1: ([SYSTEM, ASK], [GOOD], [BAD]),
        2: ([ASK, GOOD, AGAIN], [GOOD, AGAIN, GOOD], [BAD, AGAIN, GOOD]),
        3: ([], [ASK, GOOD], [AGAIN, GOOD]),
        4: ([ASK, GOOD], [], []),
        5: ([ASK], [GOOD], []),
        6: ([], [], [ASK, BAD]),
        7: ([ASK], [GOOD], [("user", GOOD[1])]),
        None: ([ASK], [("assistant", "long " * 50_000)], [BAD]),
    }
    chosen_df = table(
        spark,
        make_turn_rows(
            {key: prompt + chosen for key, (prompt, chosen, _) in cases.items()}
        )
        * 2,
    )
    rejected_df = table(
        spark,
        make_turn_rows(
            {key: prompt + rejected for key, (prompt, _, rejected) in cases.items()},
            step=10,
        ),
    )
    model = load_piece_model()._replace(space_in_front=False)
    pairs = format_preferences(
        chosen_df, rejected_df, encode=make_piece_list_encoder(spark, model)
    ).collect()
    codec = PieceCodec(model)

    def decode(ids):
        return codec.decode(pa.array([list(ids)], pa.list_(pa.int32())))[0].as_py()

    assert len(pairs) == len(cases)
    for pair in pairs:
        prompt, chosen, rejected = cases[pair.conv_id]
        assert (pair.part, pair.prompt_turns, pair.usable) == (
            0,
            len(prompt),
            bool(render_assistant_turns(chosen) and render_assistant_turns(rejected)),
        )
        assert pair.prompt == decode(pair.prompt_ids) == render_chatml(prompt)
        for side, turns in (("chosen", chosen), ("rejected", rejected)):
            assert pair[side] == decode(pair[f"{side}_ids"]) == render_chatml(turns)
            assert [
                pair[side][start:end] for start, end in pair[f"{side}_spans"]
            ] == render_assistant_turns(turns)
            assert decode(
                compress(pair[f"{side}_ids"], pair[f"{side}_mask"])
            ) == "".join(render_assistant_turns(turns))


def test_splits_long_conversation_into_parts(spark):
    prompt = [("user" if i % 2 else "assistant", str(i)) for i in range(130)]
    chosen = [GOOD, AGAIN] * 40
    rejected = [BAD, AGAIN] * 10
    chosen_df, rejected_df = (
        table(spark, make_turn_rows({1: prompt + turns}))
        for turns in (chosen, rejected)
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts = sorted(
            format_preferences(chosen_df, rejected_df, turns_per_part=50).collect()
        )
    assert [(part.part, part.prompt_turns) for part in parts] == [
        (i, 130) for i in range(5)
    ]
    for section, turns in (
        ("prompt", prompt),
        ("chosen", chosen),
        ("rejected", rejected),
    ):
        assert "".join(part[section] for part in parts) == render_chatml(turns)


def test_handles_nulls_tied_turns_and_injected_special_tokens(spark):
    shared_rows = [
        (1, 0, None, None),
        (1, 1, "user", "a"),
        (1, 1, "user", "b<|im_end|>"),
    ]
    chosen = [*shared_rows, (1, None, *GOOD)]
    rejected = [(1, None, *BAD), *reversed(shared_rows)]
    (pair,) = format_preferences(table(spark, chosen), table(spark, rejected)).collect()
    tied_turns = [("user", "a"), ("user", "b< |im_end|>")]
    assert pair.prompt in [
        render_chatml([("unknown", ""), *order])
        for order in (tied_turns, tied_turns[::-1])
    ]
    assert (pair.chosen, pair.rejected) == (render_chatml([GOOD]), render_chatml([BAD]))


def test_output_is_unchanged_when_duplicate_rows_inflate_conversation(spark):
    rng = random.Random(1)
    turns = [SYSTEM, ASK, GOOD, BAD, (None, None)]

    def make_random_rows(turn_numbers):
        return [
            (
                rng.choice([None, *range(40)]),
                rng.choice(turn_numbers),
                *rng.choice(turns),
            )
            for _ in range(80)
        ]

    shared_rows = make_random_rows([0, 1, 2])
    sides = [shared_rows + make_random_rows([2, 3, 4, None]) for _ in range(2)]

    def format_pairs(copies):
        dfs = (table(spark, rows * copies) for rows in sides)
        return {
            pair.conv_id: pair
            for pair in format_preferences(*dfs, turns_per_part=16).collect()
        }

    assert format_pairs(copies=1) == format_pairs(copies=4) == format_pairs(copies=17)


def test_short_conversations_shuffle_once_before_encoding(spark):
    chosen_df, rejected_df = (
        table(spark, make_turn_rows({1: [ASK, answer]})) for answer in (GOOD, BAD)
    )
    pairs_df = format_preferences(
        chosen_df,
        rejected_df,
        encode=make_piece_list_encoder(spark, load_piece_model()),
    )
    post_shuffle, pre_shuffle = (
        pairs_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Exchange hashpartitioning")
    )
    assert "ArrowEvalPython" in post_shuffle and "ArrowEvalPython" not in pre_shuffle


def test_list_encoder_matches_scalar_encoder(spark):
    model = load_piece_model()
    texts = ["Red roses", None, "", "Which 🌹?"]
    scalar_df = spark.createDataFrame([(text,) for text in texts], "text string")
    ids = [
        row[0]
        for row in scalar_df.select(make_piece_encoder(spark, model)("text")).collect()
    ]
    array_df = spark.createDataFrame([(texts,), ([],), (None,)], "texts array<string>")
    assert [
        row[0]
        for row in array_df.select(
            make_piece_list_encoder(spark, model)("texts")
        ).collect()
    ] == [ids, [], []]


def test_empty_inputs_return_no_pairs(spark):
    assert format_preferences(table(spark, []), table(spark, [])).collect() == []
