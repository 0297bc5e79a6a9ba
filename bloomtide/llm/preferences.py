"""Format chosen and rejected conversations as a shared prompt and two completions with loss masks."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomtide.llm.spans import bind_once
from bloomtide.operators.joins import join_lookup, checkpoint_and_measure
from bloomtide.operators.rows import evaluate_once
from bloomtide.session import materialize

SIDES = ("chosen", "rejected")


class ChatTemplate(NamedTuple):
    """A ChatML-style turn format: ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def defuse(self, text: Column) -> Column:
        """Escape template markers in ``text`` by inserting a space, so that it cannot inject a turn."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


CHAT_ML = ChatTemplate()


def _prepare_turns(
    conversations: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    """Normalize one side's rows and add a non-null ``pair`` join key."""
    return conversations.select(
        F.lit(side).alias("side"),
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias("pair"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(template.missing_role)).alias(
            "role"
        ),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def _with_content_hash(turns: DataFrame) -> DataFrame:
    """Add a hash of role and text, used to compare turns and break ordering ties."""
    return turns.withColumn(
        "content", F.unhex(F.md5(F.to_json(F.array("role", "text"))))
    )


def _with_sections(turns: DataFrame) -> DataFrame:
    """Label each turn with its ``section`` and keep only one side's copy of the prompt."""
    in_prompt = F.col("position") < F.col("prompt_turns")
    deduplicated = turns.filter(~in_prompt | (F.col("side") == SIDES[0]))
    return deduplicated.withColumn(
        "section", F.when(in_prompt, "prompt").otherwise(F.col("side"))
    )


def _partition_short_pairs(turns: DataFrame) -> DataFrame:
    """Assign turn positions and sections for pairs that fit in one part. All steps reuse one shuffle on ``pair``."""
    partitioned = _with_content_hash(turns.repartition("pair").distinct())
    turn_window = Window.partitionBy("pair", "side").orderBy(
        F.asc_nulls_last("turn"), "content"
    )
    numbered = partitioned.withColumn(
        "position", F.row_number().over(turn_window).cast("bigint") - 1
    )

    position_window = Window.partitionBy("pair", "position").orderBy("side")
    other_side_hash = F.coalesce(
        F.lead("content").over(position_window), F.lag("content").over(position_window)
    )
    compared = numbered.withColumn(
        "differs_at",
        F.when(~F.col("content").eqNullSafe(other_side_hash), F.col("position")),
    )
    pair_window = Window.partitionBy("pair")
    first_difference = F.coalesce(
        F.min("differs_at").over(pair_window), F.max("position").over(pair_window) + 1
    )
    return _with_sections(
        compared.withColumns(
            {"prompt_turns": first_difference, "part": F.lit(0).cast("bigint")}
        )
    )


def _with_positions(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns from 0, using a distributed sort and cumulative per-partition counts."""
    ordered = turns.distinct().orderBy(
        "pair", "side", F.asc_nulls_last("turn"), "content"
    )
    row_id = F.monotonically_increasing_id()
    numbered = materialize(
        ordered.withColumns({"task": F.spark_partition_id(), "serial": row_id})
    )
    group_keys = ["pair", "side", "task"]
    partition_stats = numbered.groupBy(*group_keys).agg(
        F.count(F.lit(1)).alias("turns"), F.min("serial").alias("first")
    )
    preceding_turns = F.sum("turns").over(
        Window.partitionBy("pair", "side").orderBy("task")
    ) - F.col("turns")
    offsets = partition_stats.select(
        *group_keys, (preceding_turns - F.col("first")).alias("shift")
    )
    with_offsets = join_lookup(numbered, offsets, group_keys, hot_keys=False)
    return with_offsets.select(
        "pair",
        "side",
        "turn_key",
        "content",
        (F.col("serial") + F.col("shift")).alias("position"),
    )


def _partition_long_pairs(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Position the turns of arbitrarily long pairs using only hashes, then rejoin the texts and repartition by part."""
    key_fields = F.struct("side", F.array("pair.conv_id", "turn"), "content")
    keyed = _with_content_hash(turns).withColumn(
        "turn_key", F.unhex(F.md5(F.to_json(key_fields)))
    )
    numbered = _with_positions(keyed.drop("role", "text"))
    is_shared = (F.count(F.lit(1)) == 2) & (F.min("content") == F.max("content"))
    compared = numbered.groupBy("pair", "position").agg(is_shared.alias("shared"))
    first_difference = F.coalesce(
        F.min(F.when(~F.col("shared"), F.col("position"))), F.count(F.lit(1))
    )
    prompt_lengths = compared.groupBy("pair").agg(
        first_difference.alias("prompt_turns")
    )

    turn_metadata = _with_sections(
        join_lookup(numbered, prompt_lengths, ["pair"])
    ).drop("pair", "side", "content")
    texts = keyed.select("turn_key", "pair", "role", "text").dropDuplicates(
        ["turn_key"]
    )
    part = F.floor(F.col("position") / turns_per_part)
    return (
        texts.join(turn_metadata, "turn_key")
        .withColumn("part", part)
        .repartition("pair", "part")
    )


def _loss_spans(turns: Column) -> Column:
    """Return the span of each trained turn's text and closing marker within the rendered ``turns``."""
    lengths = F.transform(
        turns, lambda turn: F.length(turn["head"]) + F.length(turn["body"])
    )
    turn_offsets = F.aggregate(
        lengths,
        F.array(F.lit(0)),
        lambda acc, length: F.array_append(acc, F.element_at(acc, -1) + length),
    )

    def build_spans(offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            start = offsets[index] + F.length(turn["head"])
            end = offsets[index + 1]
            return F.when(
                turn["trained"], F.struct(start.alias("start"), end.alias("end"))
            )

        return F.filter(F.transform(turns, build_span), lambda span: span.isNotNull())

    return bind_once(turn_offsets, build_spans)


def _section_columns(section: str, with_ids: bool) -> list[Column]:
    turns = F.filter("turns", lambda turn: turn["section"] == section)

    def build_loss_mask(turn: Column) -> Column:
        head_length = F.size(turn["head_ids"])
        body_length = F.size(turn["body_ids"])
        return F.concat(
            F.array_repeat(F.lit(False), head_length),
            F.array_repeat(turn["trained"], body_length),
        )

    columns = {
        section: F.array_join(
            F.transform(turns, lambda turn: F.concat(turn["head"], turn["body"])), ""
        )
    }
    if section in SIDES:
        columns[f"{section}_spans"] = _loss_spans(turns)
    if with_ids:
        columns[f"{section}_ids"] = F.flatten(
            F.transform(turns, lambda turn: F.concat(turn.head_ids, turn.body_ids))
        )
    if with_ids and section in SIDES:
        columns[f"{section}_mask"] = F.flatten(F.transform(turns, build_loss_mask))
    return [value.alias(name) for name, value in columns.items()]


def _with_token_ids(parts: DataFrame, encode: Callable[[Column], Column]) -> DataFrame:
    """Tokenize turn headers and bodies separately, so that no token crosses a loss mask boundary."""
    ids = F.col("ids")

    def attach_ids(turn: Column, index: Column) -> Column:
        return turn.withField("head_ids", ids[2 * index]).withField(
            "body_ids", ids[2 * index + 1]
        )

    texts = F.flatten(
        F.transform("turns", lambda turn: F.array(turn["head"], turn["body"]))
    )
    return evaluate_once(parts, "ids", encode(texts)).withColumn(
        "turns", F.transform("turns", attach_ids)
    )


def _render_parts(
    turns: DataFrame, template: ChatTemplate, encode: Callable[[Column], Column] | None
) -> DataFrame:
    """Render one row per part. Its turns are already co-located and tokenized last, so token ids are not shuffled."""
    fields = {
        "head": F.concat(
            F.lit(template.opening), template.defuse(F.col("role")), F.lit("\n")
        ),
        "body": F.concat(
            template.defuse(F.col("text")), F.lit(f"{template.closing}\n")
        ),
        "trained": F.col("role") == template.trained_role,
    }
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("position", "section", *fields))
    )
    parts = (
        turns.withColumns(fields)
        .groupBy("pair", "part", "prompt_turns")
        .agg(sorted_turns.alias("turns"))
    )
    if encode:
        parts = _with_token_ids(parts, encode)
    sections = [
        column
        for section in ("prompt", *SIDES)
        for column in _section_columns(section, encode is not None)
    ]
    is_usable = (F.size("chosen_spans") > 0) & (F.size("rejected_spans") > 0)
    return parts.select("pair.conv_id", "part", "prompt_turns", *sections).withColumn(
        "usable", is_usable
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHAT_ML,
    encode: Callable[[Column], Column] | None = None,
    turns_per_part: int = 256,
) -> DataFrame:
    """Build preference pairs from two tables of ``conv_id``, ``turn``, ``role`` and ``text``, matched by id.

    The longest common prefix of turns (same role and text on both sides) is rendered once as ``prompt``, and
    ``prompt_turns`` is its length. The remaining turns form the ``chosen`` and ``rejected`` completions.
    ``<side>_spans`` marks the code points to train on: the trained role's texts, including the closing marker
    and newline. If ``encode`` is provided (e.g. from ``make_piece_list_encoder``), the result also includes
    ``prompt_ids``, ``<side>_ids`` and a per-token boolean ``<side>_mask``. ``usable`` is true when both
    completions in the row have at least one loss span.

    Each pair produces one row with ``part`` 0. A pair with more than ``turns_per_part`` turns continues in
    parts 1, 2 and so on, so that no task holds the whole conversation. All other pairs need a single shuffle.

    Duplicate rows are dropped. Distinct rows with the same turn number are all kept, ordered by content hash,
    and null turn numbers sort last. Null texts become empty strings, null roles become the template's
    ``missing_role``, and null ids form one conversation. Identical sides produce empty completions. If a side
    is missing, the prompt and that side's completion are empty.
    """
    turns = _prepare_turns(chosen, SIDES[0], template).unionByName(
        _prepare_turns(rejected, SIDES[1], template)
    )
    turn_counts = turns.groupBy("pair").agg(
        F.greatest(*(F.count_if(F.col("side") == side) for side in SIDES)).alias("rows")
    )
    long_pairs = checkpoint_and_measure(
        turn_counts.filter(F.col("rows") > turns_per_part).select("pair")
    )
    rendered_short = _render_parts(
        _partition_short_pairs(join_lookup(turns, long_pairs, ["pair"], "left_anti")),
        template,
        encode,
    )
    if not long_pairs.count:
        return rendered_short
    rendered_long = _render_parts(
        _partition_long_pairs(join_lookup(turns, long_pairs, ["pair"]), turns_per_part),
        template,
        encode,
    )
    return rendered_short.unionByName(rendered_long)
