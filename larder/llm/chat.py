"""Render a conversation once from each participant's perspective, using only Spark SQL.

The participant's own messages get the assistant role and are included in the loss mask. All other
speakers become named users, and system messages keep their role.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.names import quoted
from larder.llm.corpus import broadcast_if_small
from larder.llm.expressions import let, prefix_scan
from larder.llm.interim import materialise
from larder.operators.joins import salted_join
from larder.operators.numbering import with_consecutive_ids

UNKNOWN_SPEAKER = "unknown"

_MESSAGE_ORDER = ("unnumbered", "turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: `start`, role and name, newline, text, `end`, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def header(self, role: Column, name: Column) -> Column:
        name = F.concat(
            F.lit("name="), F.regexp_replace(self._defused(name), r"\s+", "_")
        )
        return F.concat(F.lit(self.start), F.concat_ws(" ", role, name), F.lit("\n"))

    def body(self, text: Column) -> Column:
        return F.concat(self._defused(text), F.lit(self.end))

    def _defused(self, text: Column) -> Column:
        """Escape special tokens in `text` by inserting a space, to prevent message injection."""
        for token in (self.start, self.end):
            text = F.replace(text, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speakers: Sequence[str] = ("system",),
    template: ChatTemplate = ChatTemplate(),
    max_messages: int = 1024,
) -> DataFrame:
    """Render `turns` (conv_id, turn, `speaker_col`, text) once per conversation and participant.

    Returns conv_id, `part`, `perspective`, the rendered `text`, its `messages` as (role, name,
    start, end), and the loss `mask`: the code point spans of the assistant's texts and end tokens.
    Conversations longer than `max_messages` are split into consecutive parts of that size, numbered
    from 0. Each part is rendered for all participants of the conversation, with an empty mask for
    those who have no messages in it. The conversation's leading system messages are prepended to
    every later part; they are excluded from the mask and don't count towards `max_messages`.

    Messages are ordered by turn, nulls last, then by speaker and text. Null text is treated as
    empty, and rows are deduplicated on all four columns. A null speaker is rendered as `unknown`
    and gets no perspective; a conversation without participants is rendered once, with a null
    perspective and an empty mask. Null conv_ids form one conversation. Empty input produces empty
    output, and other columns are ignored.
    """
    messages = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.col(quoted(speaker_col)).cast("string").alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    is_system = F.col("speaker").isin(*system_speakers).eqNullSafe(True)
    participant = F.when(~is_system, F.col("speaker"))
    message_struct = F.when(F.col("text").isNotNull(), F.struct(*_MESSAGE_ORDER))
    conversations = (
        _split_conversations(messages, is_system, max_messages)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_set(message_struct)).alias("said"),
            F.collect_set(participant).alias("participants"),
        )
    )

    def render_message(message: Column) -> Column:
        role = (
            F.when(message["speaker"].isin(*system_speakers), "system")
            .when(message["speaker"] == F.col("perspective"), "assistant")
            .otherwise("user")
        )
        name = F.when(
            role == "user", F.coalesce(message["speaker"], F.lit(UNKNOWN_SPEAKER))
        )
        return let(
            template.body(message["text"]),
            lambda body: F.struct(
                role.alias("role"),
                name.alias("name"),
                F.length(body).alias("body_length"),
                F.concat(template.header(role, name), body, F.lit("\n")).alias("line"),
            ),
        )

    def compute_body_span(message: Column, line_end: Column) -> Column:
        start = line_end - 1 - message["body_length"]
        end = line_end - 1
        return F.struct(
            message["role"], message["name"], start.alias("start"), end.alias("end")
        )

    line_ends = prefix_scan(
        F.transform("rendered.line", F.length), lambda left, right: left + right
    )
    assistant_spans = F.filter(
        "messages", lambda message: message["role"] == "assistant"
    )
    return (
        conversations.withColumn("perspective", F.explode_outer("participants"))
        .withColumn("rendered", F.transform("said", render_message))
        .select(
            "conv_id",
            "part",
            "perspective",
            F.array_join("rendered.line", "").alias("text"),
            F.zip_with("rendered", line_ends, compute_body_span).alias("messages"),
        )
        .withColumn(
            "mask",
            F.transform(assistant_spans, lambda span: span.dropFields("role", "name")),
        )
    )


def _split_conversations(
    messages: DataFrame, is_system: Column, max_messages: int
) -> DataFrame:
    """Assign each message a `part`, using a distributed sort to rank those in long conversations.

    Each part of a long conversation also gets the leading system messages, and a placeholder row
    with null text for every speaker.
    """
    conv_hash = F.xxhash64("conv_id")
    counts = messages.groupBy(conv_hash.alias("long")).count()
    long_convs = broadcast_if_small(
        materialise(counts.filter(F.col("count") > max_messages))
    )
    first_part = F.lit(0).cast("bigint")
    if long_convs.isEmpty():
        return messages.withColumn("part", first_part)

    is_long = conv_hash == F.col("long")
    long_conv_messages = messages.join(long_convs, is_long, "semi").distinct()
    ranked = with_consecutive_ids(
        long_conv_messages, "conv_id", *_MESSAGE_ORDER, name="rank"
    )
    ranked = ranked.withColumn("conversation", F.struct("conv_id"))
    bounds = ranked.groupBy("conversation").agg(
        F.min("rank").alias("first"),
        F.min(F.when(~is_system, F.col("rank"))).alias("opening_end"),
        F.max("rank").alias("last"),
    )
    part, last_part = (
        F.floor((F.col(c) - F.col("first")) / max_messages) for c in ("rank", "last")
    )
    end_part = F.when(F.col("rank") < F.col("opening_end"), last_part).otherwise(part)
    split_messages = salted_join(ranked, bounds, ["conversation"], "rank").select(
        *messages.columns, F.explode(F.sequence(part, end_part))
    )
    speakers = ranked.select("conversation", "conv_id", "speaker").distinct()
    placeholders = salted_join(speakers, bounds, ["conversation"], "speaker").select(
        "conv_id", "speaker", F.explode(F.sequence(first_part, last_part)).alias("part")
    )
    unsplit_messages = messages.join(long_convs, is_long, "anti").withColumn(
        "part", first_part
    )
    return unsplit_messages.union(split_messages).unionByName(
        placeholders, allowMissingColumns=True
    )
