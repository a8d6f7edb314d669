"""Format conversations as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from porchlight.llm.template_compiler import PartTemplate
from porchlight.session import use_small_arrow_batches

_RENDERED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": "int32", "stop": "int32"})),
    }
)
_DIGESTS_PER_BATCH = 1000


class ControlStringEscaper:
    """Escapes control strings in text by inserting a backslash after their first character.

    A control string that already has backslashes at that position gets one more, so escaping is reversible. All other
    text, including other backslashes, is unchanged.
    """

    def __init__(self, controls: Sequence[str]):
        for first, second in product(controls, repeat=2):
            suffixes = [first[start:] for start in range(1, len(first))]
            if (
                not suffixes
                or "\\" in first
                or any(
                    suffix.startswith(second) or second.startswith(suffix)
                    for suffix in suffixes
                )
            ):
                raise ValueError(
                    f"control strings need two characters, no backslash and no overlap: {first}, {second}"
                )
        patterns = [
            (re.escape(control[0]), re.escape(control[1:])) for control in controls
        ]
        self._unescaped = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in patterns) or "(?!)"
        )
        self._added_backslash = (
            "|".join(rf"\\(?<={head}\\)(?=\\*{tail})" for head, tail in patterns)
            or "(?!)"
        )

    def escape(self, text: str | None) -> str:
        return self._unescaped.sub(r"\g<0>\\", text or "")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._added_backslash, "")


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the control strings handled by its ``escape`` filter.

    The template loops once over ``messages``, each with a ``role`` and a ``text``; see ``PartTemplate``.
    ``turn_pattern`` is a regex that matches one formatted turn and captures its role and text.
    """

    template: str
    controls: tuple[str, ...]
    constants: dict[str, object]
    turn_pattern: str


INSTRUCTION_FORMAT = ChatFormat(
    template="""
        {{- bos -}}
        {%- for message in messages -%}
            {{ '[INST]' ~ message.role | escape ~ '[/INST]' }}
            {%- if message.role == 'assistant' -%}
                {% generation %}{{ message.text | escape }}{% endgeneration %}
            {%- else -%}
                {{ message.text | escape }}
            {%- endif -%}
            {{ eos }}
        {%- endfor -%}
        {{- '[INST]assistant[/INST]' if add_generation_prompt -}}
    """,
    controls=("<s>", "</s>", "[INST]", "[/INST]"),
    constants={"bos": "<s>", "eos": "</s>", "add_generation_prompt": False},
    turn_pattern=r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>",
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    Each span holds the ``start`` and ``stop`` offsets of a generation block, in code points. Conversations are split
    into parts of ``turns_per_part`` turn numbers, so no task collects an unbounded conversation. Concatenating the parts
    in order gives the same text for any ``turns_per_part``. Templates that cannot guarantee this are rejected before any
    data is read.

    Null roles and texts are treated as empty, and rows with a null id form one conversation. Rows are ordered by turn
    (nulls first), then by role and text. Duplicate rows are kept, text is never truncated, other columns are ignored,
    and empty input produces no rows.
    """
    use_small_arrow_batches(turns_df.sparkSession)
    template = PartTemplate(
        chat_format.template,
        "messages",
        chat_format.constants,
        {"escape": ControlStringEscaper(chat_format.controls).escape},
    )

    def render(parts: pa.Array) -> pa.Array:
        return pa.array(
            [template.render_part(**part.as_py()) for part in parts], _RENDERED_TYPE
        )

    fields = [
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("role", "text")
    ]
    messages_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        expr(f"greatest(turn, 0) DIV {turns_per_part}").alias("part"),
        struct("turn", *fields).alias("message"),
    )
    by_part = messages_df.groupBy("conversation", "part")
    parts_df = by_part.agg(sort_array(collect_list("message")).alias("items"))

    # Each window holds one small row per part. The first and last messages are included only if the template uses them.
    conv_window = Window.partitionBy("conversation")
    boundary_aggs = {
        name: agg_fn
        for name, agg_fn in {"first": F.min, "last": F.max}.items()
        if name in template.wanted
    }
    metadata_df = by_part.agg(
        count("*").alias("n"),
        *(agg_fn("message").alias(name) for name, agg_fn in boundary_aggs.items()),
    )
    metadata_df = metadata_df.withColumns(
        {
            "start": F.sum("n").over(conv_window.orderBy("part")) - col("n"),
            "length": F.sum("n").over(conv_window),
            **{
                name: agg_fn(name).over(conv_window)
                for name, agg_fn in boundary_aggs.items()
            },
        }
    )
    render_args = struct("items", "start", "length", *boundary_aggs)
    rendered = arrow_udf(
        render, "text string, loss_spans array<struct<start: int, stop: int>>"
    )(render_args)
    formatted_df = parts_df.join(metadata_df, ["conversation", "part"]).withColumn(
        "rendered", rendered
    )
    return formatted_df.select("conversation.conv_id", "part", "rendered.*")


def parse_turns(
    text: Column | str, chat_format: ChatFormat = INSTRUCTION_FORMAT
) -> Column:
    """Parse formatted text into an array of turns, each with its original, unescaped ``role`` and ``text``."""
    unescape = ControlStringEscaper(chat_format.controls).unescape
    roles, texts = (
        regexp_extract_all(text, lit(chat_format.turn_pattern), group)
        for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, content: struct(
            unescape(role).alias("role"), unescape(content).alias("text")
        ),
    )


def extract_loss_text(
    text: Column | str,
    spans: Column | str,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
) -> Column:
    """Extract and unescape the text of each loss span, then concatenate the results without a separator."""
    unescape = ControlStringEscaper(chat_format.controls).unescape
    span_texts = transform(
        spans,
        lambda span: substring(text, span["start"] + 1, span["stop"] - span["start"]),
    )
    return array_join(transform(span_texts, lambda span_text: unescape(span_text)), "")


def audit_formatted(
    formatted_df: DataFrame, chat_format: ChatFormat = INSTRUCTION_FORMAT
) -> DataFrame:
    """Parse each formatted conversation and compute sizes and SHA-256 digests to reconcile against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the text in the
    loss spans. Partial digests cannot be merged, so each conversation's parts are hashed incrementally, in order.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    parts_df = formatted_df.withColumn(
        "turns", parse_turns("text", chat_format)
    ).select(
        "conv_id",
        "part",
        array_size("turns").alias("n_turns"),
        array_join(lines, "").alias("lines"),
        extract_loss_text("text", "loss_spans", chat_format).alias("loss"),
        length("text").alias("n_chars"),
    )
    schema = (
        f"conv_id {formatted_df.schema['conv_id'].dataType.simpleString()}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    return (
        parts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_parts, schema)
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["conv_id"], batch.to_struct_array())
    )
    digests = (
        _digest_conversation(conv_id, (part.as_py() for _, part in parts))
        for conv_id, parts in groupby(rows, itemgetter(0))
    )
    while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(digest_batch)


def _digest_conversation(conv_id: pa.Scalar, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["loss"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss"])
        formatted_chars += part["n_chars"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
