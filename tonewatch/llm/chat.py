"""Convert chat logs to training text by replaying events into final messages and rendering them, without Python UDFs.

Each event has a ``conv_id``, the ``turn`` and ``message_id`` of the message it applies to, a sequence number
``seq``, a ``kind``, a ``role`` and a ``text``. The event kinds are:

    message     starts the message with this text
    delta       appends streamed text
    edit        replaces the text
    regenerate  restarts the message with this text and supersedes earlier messages with the same turn and role
    delete      removes the message, unless a later non-delta event restores it
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewatch.llm.frames import let, filter_by_keys
from tonewatch.llm.words import text_or_empty
from tonewatch.sources.scratch import materialize

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 1024

_CHUNK_CHARS = 1024
_PART_KEYS = ("conv_id", "part")
_MESSAGE_KEYS = (*_PART_KEYS, "turn", "message_id")


def format_chats(
    events_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row per conversation with ``n_turns``, the ``formatted`` text and its ``loss_spans``.

    Delegates to ``format_chat_parts``, so a very long conversation is sorted and replayed across many tasks.
    ``turns_per_part`` does not affect the result. Only multi-part conversations are shuffled a second time.

    Null text is treated as empty, and text is never truncated. Extra columns are ignored, and empty input returns
    no rows. See ``replay_events`` and ``render_messages`` for the handling of ties, duplicates and other nulls.
    """
    parts_df = events_df.select(
        "conv_id", get_part_index(F.col("turn"), turns_per_part)
    ).distinct()
    multi_part_ids_df = materialize(
        parts_df.groupBy("conv_id").count().filter(F.col("count") > 1).select("conv_id")
    )
    single_part_df, multi_part_df = (
        format_chat_parts(
            filter_by_keys(events_df, multi_part_ids_df, join_type),
            loss_roles,
            turns_per_part,
        )
        for join_type in ("left_anti", "left_semi")
    )
    return single_part_df.drop("part").unionByName(_merge_parts(multi_part_df))


def format_chat_parts(
    events_df: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Like ``format_chats``, but return one row per ``part``, for conversations too long to fit in a single value.

    A part is a range of ``turns_per_part`` turn numbers. The events are shuffled once.
    """
    return render_messages(replay_events(events_df, turns_per_part), loss_roles)


def _merge_parts(parts_df: DataFrame) -> DataFrame:
    window = (
        Window.partitionBy("conv_id")
        .orderBy(F.asc_nulls_last("part"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = parts_df.withColumn(
        "offset", F.sum(F.length("formatted")).over(window) - F.length("formatted")
    )
    spans = F.transform(
        "loss_spans",
        lambda span: span.withField("start", span["start"] + F.col("offset")),
    )
    texts = F.sort_array(F.collect_list(F.struct("offset", "formatted")))["formatted"]
    return offsets_df.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.array_join(texts, "").alias("formatted"),
        F.sort_array(F.flatten(F.collect_list(spans))).alias("loss_spans"),
    )


def get_part_index(turn: Column, turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the part index of a turn. A null turn maps to the null part, which sorts last."""
    return F.call_function("div", turn, F.lit(turns_per_part))


def replay_events(
    events_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay events and return the final ``role`` and ``text`` of every non-deleted message.

    Events are applied in ``seq`` order, nulls first. Ties put deltas last and are then broken by kind and text.
    Duplicate events count once. A null kind is treated as ``message``, and unknown kinds are ignored.
    The role is the first non-null one, defaulting to ``assistant`` for regenerated messages and to an empty
    string otherwise. Null IDs are grouped like any other key value.
    """
    kind = F.coalesce("kind", F.lit("message"))
    valid_df = events_df.filter(kind.isin(*EVENT_KINDS)).select(
        "conv_id",
        get_part_index(F.col("turn"), turns_per_part).alias("part"),
        "turn",
        "message_id",
        "seq",
        (kind == "delta").alias("is_delta"),
        kind.alias("kind"),
        "role",
        text_or_empty("text").alias("text"),
    )
    newest_first = Window.partitionBy(*_MESSAGE_KEYS).orderBy(
        *map(F.desc, ("seq", "is_delta", "kind", "text", "role"))
    )
    later_events_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    all_events_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    order_key = F.struct("seq", "message_id")
    history_cols = {
        "restarts": F.count_if(~F.col("is_delta")).over(later_events_window),
        "role": F.last("role", True).over(all_events_window),
        "started": F.min(order_key).over(all_events_window),
        "regenerated": F.max(F.when(F.col("kind") == "regenerate", order_key)).over(
            all_events_window
        ),
    }
    active_events_df = (
        valid_df.repartition(*_PART_KEYS)
        .withColumns(history_cols)
        .filter(F.col("restarts") == 0)
    )
    messages_df = active_events_df.groupBy(
        *_MESSAGE_KEYS, "started", "regenerated"
    ).agg(
        F.coalesce(
            F.max("role"), F.when(F.isnotnull("regenerated"), "assistant"), F.lit("")
        ).alias("role"),
        F.array_join(
            F.sort_array(F.collect_set(F.struct("seq", "is_delta", "text")))["text"], ""
        ).alias("text"),
        F.bool_or(F.col("kind") == "delete").alias("deleted"),
    )
    last_regenerated = F.max("regenerated").over(
        Window.partitionBy(*_PART_KEYS, "turn", "role")
    )
    is_superseded = (
        F.greatest("started", "regenerated") < last_regenerated
    ).eqNullSafe(True)
    final_df = messages_df.withColumn(
        "deleted", F.col("deleted") | is_superseded
    ).filter(~F.col("deleted"))
    return final_df.select(*_MESSAGE_KEYS, "role", "text")


def render_messages(
    messages_df: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render each message as ``<|im_start|>role\\ntext<|im_end|>\\n``, ordered by turn, then role and text.

    A loss span is the zero-based ``start`` and the ``length``, in code points, of the text of a message whose role
    is in ``loss_roles``. Text is escaped and roles are URL-encoded, so neither can inject a turn delimiter.
    """
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns_df = messages_df.withColumns({"head": header, "body": escape(F.col("text"))})
    window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.length("head") + F.length("body") + len(TURN_END)).over(window)
    offsets_df = turns_df.withColumns(
        {"start": end - len(TURN_END) - F.length("body"), "length": F.length("body")}
    )

    rendered_turn = F.struct(
        "start", F.concat("head", "body", F.lit(TURN_END)).alias("text")
    )
    span = F.when(F.col("role").isin(*loss_roles), F.struct("start", "length"))
    return offsets_df.groupBy(*_PART_KEYS).agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.sort_array(F.collect_list(rendered_turn))["text"], "").alias(
            "formatted"
        ),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """Escape all control tokens by inserting a backslash after each ``<`` followed by ``|`` or a backslash."""
    return F.replace(
        F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, f"\\Q{TURN_END}\\E"), ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def read_span(span: Column, chunks: Column) -> Column:
        start_chunk = F.floor(span["start"] / _CHUNK_CHARS)
        offset = span["start"] % _CHUNK_CHARS
        segment = F.array_join(
            F.slice(
                chunks,
                start_chunk + 1,
                F.ceil((offset + span["length"]) / _CHUNK_CHARS),
            ),
            "",
        )
        return unescape(F.substr(segment, offset + 1, span["length"]))

    # Indexing a UTF-8 string scans from the start, so chunk the text and scan only the chunks each span overlaps.
    chunked = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return F.array_join(
        let(
            chunked,
            lambda chunks: F.transform(
                loss_spans, lambda span: read_span(span, chunks)
            ),
        ),
        "",
    )
