"""Convert chat event logs to training text with a loss mask, and parse that text back into turns.

Each event has a message key (``conv_id``, ``turn``, ``message_id``), a log sequence number ``seq``, a ``kind``, a
``role`` and a ``text``. The event kinds are:

- ``delta`` appends its text to the message;
- ``message``, ``edit`` and ``regenerate`` overwrite the message text, which later deltas may append to;
- ``delete`` removes the message, unless a later event recreates it.

Only built-in DataFrame functions are used. Message keys are counted first; the texts then need one shuffle, plus a
join only if a conversation has too many messages for one row.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from candlemill.llm.tables import stage, stage_result

RESET_EVENT_KINDS = ("message", "edit", "regenerate", "delete")

# Longer conversations are split into pieces to keep rows and tasks from growing too large.
MESSAGES_PER_PIECE = 256

# Chat template: the token that starts a conversation and the delimiters around each role's text.
BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASST]", "</s>"),
}
# Any other role is rendered as [ROLE]name[TEXT]text[/ROLE].
OTHER_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
TRAINED_ROLE = "assistant"

CONTROL_STRINGS = (
    BOS_TOKEN,
    *(tag for tags in ROLE_DELIMITERS.values() for tag in tags),
    *OTHER_ROLE_DELIMITERS,
)

# Entities that replace the first character of a control string in text. "&" is escaped first and unescaped last.
_ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}

_MESSAGE_KEY_COLUMNS = ["conv_id", "turn", "message_id"]


def format_conversations(
    events_df: DataFrame, messages_per_piece: int = MESSAGES_PER_PIECE
) -> DataFrame:
    """Combine ``fold_events`` and ``render_messages``, returning one row per conversation or piece of a long one.

    Pieces are assigned before folding so both steps share a shuffle. Deleted messages still count toward the piece
    size but render as empty strings, so a conversation with only deleted messages renders as just ``BOS_TOKEN``.
    """
    keyed_df, group_cols = _split_into_pieces(
        _key_events_by_message(events_df), messages_per_piece
    )
    return _render_pieces(
        _fold(keyed_df.repartition(*group_cols), group_cols), group_cols
    )


def fold_events(events_df: DataFrame) -> DataFrame:
    """Replay events into each message's final state: ``conv_id``, ``turn``, ``message_id``, ``role`` and ``text``.

    Events are applied in ``seq`` order, nulls first, with ties broken by content. Duplicate events and events with a
    null or unknown kind are dropped. Each message takes its latest non-null role, defaulting to an empty string. Null
    text is treated as empty. Null is a valid value in all three key columns. Other columns are ignored.
    """
    return (
        _fold(
            _key_events_by_message(events_df).repartition(*_MESSAGE_KEY_COLUMNS),
            ["conv_id"],
        )
        .filter("NOT deleted")
        .drop("deleted")
    )


def render_messages(
    messages_df: DataFrame, messages_per_piece: int = MESSAGES_PER_PIECE
) -> DataFrame:
    """Apply the chat template to ``fold_events`` output, giving ``conv_id``, ``piece``, ``formatted``, ``loss_spans``.

    Messages are ordered by turn, nulls last, then by id. ``piece`` is null if the conversation fits in one row.
    Otherwise pieces are numbered from 0 and concatenate to the full text. Loss spans are the zero-based code point
    ranges of the escaped assistant texts within each row.
    """
    active_df = messages_df.select(
        *_MESSAGE_KEY_COLUMNS, "role", "text", lit(False).alias("deleted")
    )
    return _render_pieces(*_split_into_pieces(active_df, messages_per_piece))


def _key_events_by_message(events_df: DataFrame) -> DataFrame:
    valid_df = events_df.filter(col("kind").isin("delta", *RESET_EVENT_KINDS))
    string_cols = (
        col(name).cast("string").alias(name) for name in ("kind", "role", "text")
    )
    return valid_df.select(
        *_MESSAGE_KEY_COLUMNS, struct("seq", *string_cols).alias("event")
    )


def _split_into_pieces(df: DataFrame, piece_size: int) -> tuple[DataFrame, list[str]]:
    """Add ``piece`` if any conversation exceeds ``piece_size`` messages; return the rows and their grouping columns."""
    key_structs = struct("conv_id").alias("whole"), struct(*_MESSAGE_KEY_COLUMNS).alias(
        "key"
    )
    keys_df = df.select(*_MESSAGE_KEY_COLUMNS).distinct().select(*key_structs)
    oversized_df = stage(
        keys_df.groupBy("whole").count().filter(col("count") > piece_size)
    )
    if oversized_df.isEmpty():
        return df, ["conv_id"]
    numbered_keys_df = stage_result(
        lambda: _number_messages(keys_df.join(oversized_df, "whole", "semi"))
    )
    numbered_df = df.withColumn("key", struct(*_MESSAGE_KEY_COLUMNS)).join(
        numbered_keys_df, "key", "left"
    )
    return numbered_df.select(*df.columns, expr(f"number DIV {piece_size} AS piece")), [
        "conv_id",
        "piece",
    ]


def _number_messages(keys_df: DataFrame) -> DataFrame:
    """Assign each message ``key`` a zero-based ``number`` within its conversation (``whole``).

    Keys are range-partitioned, sorted and numbered per partition, so the running sum only processes partition counts.
    """
    sort_cols = ["whole", asc_nulls_last("key.turn"), asc_nulls_last("key.message_id")]
    sorted_df = keys_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    sorted_df = stage(
        sorted_df.withColumns(
            {"range": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    counts_df = sorted_df.groupBy("whole", "range").agg(
        count("*").alias("size"), F.min("place").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("whole").orderBy("range")
    ) - col("size")
    offsets_df = counts_df.select(
        "whole", "range", (preceding_count - col("first")).alias("shift")
    )
    return sorted_df.join(offsets_df, ["whole", "range"]).selectExpr(
        "key", "place + shift AS number"
    )


def _fold(keyed_df: DataFrame, group_cols: list[str]) -> DataFrame:
    events_by_message = keyed_df.groupBy(*group_cols, "turn", "message_id")
    logs_df = events_by_message.agg(sort_array(collect_set("event")).alias("log"))
    reset_indices = transform(
        "log", lambda event, index: when(event.kind != "delta", index).otherwise(0)
    )
    return logs_df.withColumn(
        "current", F.slice("log", array_max(reset_indices) + 1, size("log"))
    ).select(
        *group_cols,
        "turn",
        "message_id",
        coalesce(try_element_at(array_compact("log.role"), lit(-1)), lit("")).alias(
            "role"
        ),
        array_join("current.text", "").alias("text"),
        expr("current[0].kind = 'delete' AS deleted"),
    )


def _render_pieces(messages_df: DataFrame, group_cols: list[str]) -> DataFrame:
    piece = col("piece") if "piece" in group_cols else lit(None).cast("long")
    prefix = when(piece > 0, "").otherwise(BOS_TOKEN)
    role = col("role")
    role_tag, text_tag, end_tag = OTHER_ROLE_DELIMITERS
    opening_tags = _map_literal(
        {name: tags[0] for name, tags in ROLE_DELIMITERS.items()}
    )
    closing_tags = _map_literal(
        {name: tags[1] for name, tags in ROLE_DELIMITERS.items()}
    )
    rendered_df = messages_df.withColumns(
        {
            "opening": coalesce(
                opening_tags[role], concat(lit(role_tag), escape(role), lit(text_tag))
            ),
            "body": escape(col("text")),
            "closing": coalesce(closing_tags[role], lit(end_tag)),
        }
    ).withColumn("rendered", expr("if(deleted, '', concat(opening, body, closing))"))
    message_window = Window.partitionBy(*group_cols).orderBy(
        asc_nulls_last("turn"), asc_nulls_last("message_id")
    )
    with_offsets_df = rendered_df.withColumn(
        "end", F.sum(length("rendered")).over(message_window) + length(prefix)
    )
    body_end = col("end") - length("closing")
    span = struct((body_end - length("body")).alias("start"), body_end.alias("stop"))
    rendered_texts = sort_array(collect_list(struct("end", "rendered")))["rendered"]
    pieces_df = with_offsets_df.groupBy(*group_cols).agg(
        concat(prefix, array_join(rendered_texts, "")).alias("formatted"),
        sort_array(
            collect_list(when((role == TRAINED_ROLE) & ~col("deleted"), span))
        ).alias("loss_spans"),
    )
    return pieces_df.select("conv_id", piece.alias("piece"), "formatted", "loss_spans")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with its ``role`` and unescaped ``text``."""
    role_tag, text_tag, end_tag = OTHER_ROLE_DELIMITERS
    opening_tags, closing_tags = zip(*ROLE_DELIMITERS.values())
    opening_pattern = f"{_alternation_pattern(opening_tags)}|{re.escape(role_tag)}.*?{re.escape(text_tag)}"
    turn_pattern = lit(
        f"(?s)({opening_pattern})(.*?)(?:{_alternation_pattern([*closing_tags, end_tag])})"
    )
    role_by_tag = _map_literal(dict(zip(opening_tags, ROLE_DELIMITERS)))

    def parse_turn(opening_tag: Column, body: Column) -> Column:
        role_name = substring(
            opening_tag,
            len(role_tag) + 1,
            length(opening_tag) - len(role_tag + text_tag),
        )
        return struct(
            coalesce(role_by_tag[opening_tag], unescape(role_name)).alias("role"),
            unescape(body).alias("text"),
        )

    return zip_with(
        regexp_extract_all(formatted, turn_pattern, 1),
        regexp_extract_all(formatted, turn_pattern, 2),
        parse_turn,
    )


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss mask span."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substring(formatted, span["start"] + 1, span["stop"] - span["start"])
        ),
    )


def escape(text: Column) -> Column:
    """Escape control strings and existing escape entities, leaving all other text unchanged."""
    for character, entity in _ESCAPE_ENTITIES.items():
        suffixes = [
            string[1:]
            for string in (*_ESCAPE_ENTITIES.values(), *CONTROL_STRINGS)
            if string[0] == character
        ]
        text = regexp_replace(
            text, f"{re.escape(character)}(?={_alternation_pattern(suffixes)})", entity
        )
    return text


def unescape(text: Column) -> Column:
    """Restore the original text by reversing ``escape``."""
    for character, entity in reversed(_ESCAPE_ENTITIES.items()):
        text = replace(text, lit(entity), lit(character))
    return text


def _alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _map_literal(entries: dict[str, str]) -> Column:
    return map_from_arrays(lit(list(entries)), lit(list(entries.values())))
