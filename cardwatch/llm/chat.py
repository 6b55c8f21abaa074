"""Format conversations for fine-tuning, with a loss mask over the assistant's responses."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
)

from cardwatch.llm.corpus import TURN_SCHEMA, conform_to_schema
from cardwatch.llm.templates import (
    FIRST_MESSAGE,
    MESSAGE_COUNT,
    ConversationRejectedError,
    Template,
    compile_template,
)
from cardwatch.operators.ranges import with_sequence_number
from cardwatch.operators.skew import skew_join
from cardwatch.storage.scratch import stage, stage_and_measure

INSTRUCTION_TEMPLATE = """\
{{ bos_token }}
{%- for message in messages -%}
    {%- if message.role == 'user' -%}
        [INST]{{ message.content | escape }}[/INST]
    {%- elif message.role == 'assistant' -%}
        [ROLE]assistant[/ROLE]{% generation %}{{ message.content | escape }}{% endgeneration %}{{ eos_token }}
    {%- else -%}
        [ROLE]{{ message.role | escape }}[/ROLE]{{ message.content | escape }}{{ eos_token }}
    {%- endif -%}
{%- endfor -%}
{%- if add_generation_prompt %}[ROLE]assistant[/ROLE]{% endif %}"""
INSTRUCTION_CONTROL_TOKENS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
INSTRUCTION_CONSTANTS = {
    "bos_token": "<s>",
    "eos_token": "</s>",
    "add_generation_prompt": False,
}
INSTRUCTION_TURN_PATTERN = re.compile(
    r"\[INST](.*?)\[/INST]|\[ROLE](.*?)\[/ROLE](.*?)</s>", re.DOTALL
)

ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
TURN_ORDER = ["unnumbered", "turn", "role", "text"]
SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
RENDERED_TYPE = pa.struct(
    {"text": pa.string(), "loss_spans": pa.list_(SPAN_TYPE), "refusal": pa.string()}
)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template (see `templates`), its constants, and the control tokens handled by its `escape` filter."""

    template: str = INSTRUCTION_TEMPLATE
    controls: tuple[str, ...] = INSTRUCTION_CONTROL_TOKENS
    constants: Mapping[str, Any] = field(default_factory=INSTRUCTION_CONSTANTS.copy)

    def compile(self) -> Template:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        return compile_template(self.template, self.constants, {"escape": self.escape})

    def escape(self, text: str) -> str:
        """Double every backslash and insert a backslash after the first character of every control token."""
        return self._escaped_after.sub(r"\g<0>\\", text)

    @cached_property
    def _escaped_after(self) -> re.Pattern:
        token_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return re.compile("|".join([r"\\", *token_patterns]))


def unescape(text: str) -> str:
    return ESCAPE_PATTERN.sub(r"\1", text)


def parse_instruction_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield (role, text) for each turn of a conversation rendered in the default format."""
    for match in INSTRUCTION_TURN_PATTERN.finditer(formatted):
        yield (
            ("user", unescape(match[1]))
            if match[1] is not None
            else (unescape(match[2]), unescape(match[3]))
        )


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as (conv_id, part, n_parts, text, loss_spans, refusal).

    Each conversation produces one row, unless it has more than `turns_per_part` turns. Longer conversations are
    split into parts that are rendered in parallel; concatenating the parts in order gives the full text.
    `loss_spans` lists the generation blocks as (start, end) code point offsets within the part. If the template
    rejects a part, its text and spans are null and `refusal` holds the reason; the job does not fail.

    Turns are ordered by turn number (nulls last), role and text, and are not deduplicated. A null role or text
    becomes an empty string. Rows with a null conv_id are dropped, extra columns are ignored, and empty input
    produces empty output.
    """
    template = chat_format.compile()

    def try_render(*args: Any) -> tuple:
        try:
            return *_render(template, *args), None
        except ConversationRejectedError as error:
            return None, None, str(error)

    @arrow_udf(
        "text string, loss_spans array<struct<start int, end int>>, refusal string"
    )
    def render(
        messages: pa.Array,
        first_messages: pa.Array,
        turn_offsets: pa.Array,
        turn_counts: pa.Array,
    ) -> pa.Array:
        columns = (
            column.to_pylist()
            for column in (messages, first_messages, turn_offsets, turn_counts)
        )
        return pa.array(map(try_render, *columns), RENDERED_TYPE)

    def to_message(turn: Column) -> Column:
        return struct(turn["role"].alias("role"), turn["text"].alias("content"))

    messages = transform(sort_array("turns"), to_message)
    first_message = to_message(col("opener"))
    rendered = render(
        messages, first_message, col("part") * turns_per_part, "n_turns"
    ).alias("rendered")
    parts_df = _split_conversations(turns_df, turns_per_part).select(
        "conv_id", "part", "n_parts", rendered
    )
    return parts_df.select("conv_id", "part", "n_parts", "rendered.*")


def _split_conversations(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns into (conv_id, part, n_parts, turns) rows of at most `turns_per_part` turns.

    Each row also has the conversation's total `n_turns` and, if it was split, its first message in `opener`.
    """
    cleaned_cols = {
        name: expr(f"make_valid_utf8(nvl({name}, ''))") for name in ("role", "text")
    }
    turns_df = (
        conform_to_schema(turns_df, TURN_SCHEMA)
        .where("conv_id IS NOT NULL")
        .withColumns({"unnumbered": isnull("turn"), **cleaned_cols})
    )
    turns_agg = collect_list(struct(*TURN_ORDER)).alias("turns")
    count_agg = count("*").alias("n_turns")

    def group_as_single_part(df: DataFrame) -> DataFrame:
        grouped_df = df.groupBy("conv_id").agg(
            expr("0L AS part"), expr("1L AS n_parts"), count_agg, turns_agg
        )
        return grouped_df.withColumn(
            "opener", lit(None).cast("struct<role string, text string>")
        )

    turn_counts_df = turns_df.groupBy("conv_id").agg(count_agg)
    oversized_df, n_oversized = stage_and_measure(
        turn_counts_df.where(f"n_turns > {turns_per_part}"), "count(*)"
    )
    if not n_oversized:
        return group_as_single_part(turns_df)
    short_df, long_df = (
        skew_join(turns_df, oversized_df, ["conv_id"], how, salt_by=TURN_ORDER)
        for how in ("left_anti", "inner")
    )
    # Use each row's position in the staged files as a tiebreaker, as there may be too many identical turns for one task.
    positioned_df = stage(long_df).selectExpr(
        "*", "xxhash64(_metadata.file_name, _metadata.row_index) AS place"
    )
    numbered_df = stage(
        with_sequence_number(positioned_df, "number", ["conv_id", *TURN_ORDER, "place"])
    )
    first_message = expr("min_by(struct(role, text), number) AS opener")
    first_turns_df = stage(
        numbered_df.groupBy("conv_id").agg(
            F.min("number").alias("first"), first_message
        )
    )
    part = expr(f"(number - first) DIV {turns_per_part} AS part")
    with_offset_df = skew_join(
        numbered_df, first_turns_df.drop("opener"), ["conv_id"], salt_by=["number"]
    )
    by_part = with_offset_df.groupBy("conv_id", part, "n_turns")
    n_parts = expr(f"(n_turns - 1) DIV {turns_per_part} + 1")
    parts_df = skew_join(
        by_part.agg(turns_agg),
        first_turns_df.drop("first"),
        ["conv_id"],
        salt_by=["part"],
        like=numbered_df,
    )
    return group_as_single_part(short_df).unionByName(
        parts_df.withColumn("n_parts", n_parts)
    )


def _render(
    template: Template,
    messages: list[dict],
    first_message: dict,
    turn_offset: int,
    n_turns: int,
) -> tuple[str, list]:
    context = {
        FIRST_MESSAGE: first_message if turn_offset else messages[0],
        MESSAGE_COUNT: n_turns,
    }
    fragments, spans, position = [], [], 0

    def emit(text: str, is_generated: bool) -> None:
        nonlocal position
        if is_generated and text:
            start = spans.pop()[0] if spans and spans[-1][1] == position else position
            spans.append((start, position + len(text)))
        fragments.append(text)
        position += len(text)

    if turn_offset == 0:
        template.opening(context, emit)
    for index, message in enumerate(messages, turn_offset):
        loop = {
            "index0": index,
            "index": index + 1,
            "length": n_turns,
            "first": index == 0,
            "last": index + 1 == n_turns,
        }
        template.message({**context, template.variable: message, "loop": loop}, emit)
    if turn_offset + len(messages) == n_turns:
        template.closing(context, emit)
    return "".join(fragments), spans
