"""Format preference pairs as a shared prompt and two masked completions, using only Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    count,
    floor,
    ifnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from millrace.operators.joins import join_null_safe, broadcast_if_small, union_by_name
from millrace.session import materialize

TURNS_PER_ROW = 1024

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role + role + after_role + text + after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    # The role whose turns a model is trained to produce.
    learned_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Pair two tables of ``conv_id, turn, role, text`` by conversation, and render each pair.

    The longest common prefix of turns, compared by number, role and text, is rendered once as
    ``prompt``. The remaining turns form the ``chosen`` and ``rejected`` completions, even if later
    turns match again. ``chosen_mask`` and ``rejected_mask`` are loss masks: ``start, end`` code
    point offsets into the completion, covering the text and end-of-turn marker of each
    ``learned_role`` turn. ``prompt_turns``, ``chosen_turns`` and ``rejected_turns`` are turn
    counts, and a row is ``trainable`` if both masks are non-empty.

    Each pair produces one row with ``part`` 0, unless its turn numbers reach ``turns_per_row`` or
    it has more than twice that many input rows. To bound row size, such pairs are split into
    consecutive parts every ``turns_per_row`` turn numbers.

    A null role or text is treated as empty. Rows with a null ``conv_id`` or ``turn`` are dropped.
    Turns are deduplicated by keeping the minimum ``(role, text)``. Identical sides produce empty
    completions, and a missing side is treated as an empty conversation. Text is never truncated.
    Other columns are ignored, and empty input gives empty output.
    """
    parts = _split_conversations(chosen, rejected, turns_per_row)
    prompt_turns = F.filter("turns", lambda x: ifnull(x.turn < col("fork"), lit(True)))
    completion_turns = F.filter("turns", lambda x: x.turn >= col("fork"))
    message_cols = {
        "prompt": prompt_turns.chosen,
        "chosen": array_compact(completion_turns.chosen),
        "rejected": array_compact(transform(completion_turns, _rejected_message)),
    }
    pairs = parts.withColumns(message_cols).select(
        "conv_id",
        "part",
        *(_render_messages(col(name), template).alias(name) for name in message_cols),
        *(_mask(col(side), template).alias(f"{side}_mask") for side in _SIDES),
        *(size(name).alias(f"{name}_turns") for name in message_cols),
    )
    return pairs.withColumn(
        "trainable", least(*(size(f"{side}_mask") for side in _SIDES)) > 0
    )


def _split_conversations(
    chosen: DataFrame, rejected: DataFrame, turns_per_row: int
) -> DataFrame:
    """Return each ``part`` of each pair with its ``turns`` and ``fork``, the first differing turn.

    Long pairs are identified by scanning only the id columns. Short pairs each fit in one task, so
    their text is shuffled only once. Long pairs are first aggregated by turn.
    """
    messages = _union_sides(chosen, rejected)
    is_long = (F.max("turn") >= turns_per_row) | (
        count("*") > len(_SIDES) * turns_per_row
    )
    long_ids = (
        messages.groupBy("conv_id")
        .agg(is_long.alias("is_long"))
        .where("is_long")
        .select("conv_id")
    )
    long_ids = broadcast_if_small(materialize(long_ids))
    short_turns = _align_turns(
        join_null_safe(messages, long_ids, ["conv_id"], "left_anti").repartition(
            "conv_id"
        )
    )
    short_parts = _collect_turns(short_turns.withColumn("part", lit(0).cast("long")))
    if long_ids.isEmpty():
        return short_parts
    long_turns = _align_turns(
        join_null_safe(messages, long_ids, ["conv_id"], "left_semi")
    )
    first_diffs = (
        long_turns.where("differs").groupBy("conv_id").agg(F.min("turn").alias("fork"))
    )
    long_parts = _collect_turns(
        long_turns.withColumn("part", floor(col("turn") / turns_per_row))
    )
    return short_parts.unionByName(
        join_null_safe(long_parts.drop("fork"), first_diffs, ["conv_id"])
    )


def _union_sides(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union both inputs with one message column per side, dropping rows with null keys."""
    message = struct(*(ifnull(name, lit("")).alias(name) for name in ("role", "text")))
    chosen_df, rejected_df = (
        df.select("conv_id", "turn", message.alias(side))
        for side, df in zip(_SIDES, (chosen, rejected))
    )
    return union_by_name(chosen_df, rejected_df).where(
        "conv_id IS NOT NULL AND turn IS NOT NULL"
    )


def _align_turns(messages: DataFrame) -> DataFrame:
    """Return one row per conversation and turn, with ``rejected`` null unless it ``differs``."""
    return (
        messages.groupBy("conv_id", "turn")
        .agg(*(F.min(side).alias(side) for side in _SIDES))
        .withColumn("differs", ~col("chosen").eqNullSafe(col("rejected")))
        .withColumn("rejected", when(col("differs"), col("rejected")))
    )


def _rejected_message(turn: Column) -> Column:
    return when(turn.differs, turn.rejected).otherwise(turn.chosen)


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each part's sorted ``turns`` and record its first differing turn as ``fork``."""
    return turns.groupBy("conv_id", "part").agg(
        sort_array(collect_list(struct("turn", "differs", *_SIDES))).alias("turns"),
        F.min(when(col("differs"), col("turn"))).alias("fork"),
    )


def _header(message: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.before_role), message.role, lit(template.after_role))


def _body(message: Column, template: ChatTemplate) -> Column:
    return concat(message.text, lit(template.after_text))


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    rendered = transform(
        messages, lambda x: concat(_header(x, template), _body(x, template))
    )
    return array_join(rendered, "")


def _mask(messages: Column, template: ChatTemplate) -> Column:
    def make_state(length: Column, spans: Column) -> Column:
        return struct(length.alias("length"), spans.alias("spans"))

    def update_state(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(_header(message, template))
        end = start + F.length(_body(message, template))
        updated_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        is_target_role = message.role == template.learned_role
        return make_state(end, when(is_target_role, updated_spans).otherwise(acc.spans))

    initial_state = make_state(
        lit(0), array().cast("array<struct<start: int, end: int>>")
    )
    return aggregate(messages, initial_state, update_state).spans
