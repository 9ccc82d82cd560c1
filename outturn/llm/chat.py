"""Convert chat event logs into training records using only Spark SQL.

A log has the columns `conv_id, turn, seq, kind, role, text`. `fold_events` replays it to get the
final state of each message, `render` applies the chat template and computes a loss mask, and
`parse_turns` and `masked_text` parse a rendered record.

Only control tokens are escaped, by inserting a backslash after their first character. A token that
already has backslashes there gets one more, so escaping is reversible and other text is unchanged.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

# Chat template: the opening and closing tokens for each role.
_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}

# Other roles use a generic format: opening token, role, separator, text, closing token.
_ROLE, _TEXT, _END = "[ROLE]", "[TEXT]", "[/ROLE]"

_CONTROL_TOKENS = [
    *(marker for pair in _MARKERS.values() for marker in pair),
    _ROLE,
    _TEXT,
    _END,
]
_CLOSING_TOKEN_PATTERN = "|".join(
    re.escape(token) for token in [*(pair[1] for pair in _MARKERS.values()), _END]
)
_CONTROL_START = "({})".format(
    "|".join(
        rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
        for token in _CONTROL_TOKENS
    )
)

_FOLD_EVENTS_SQL = """
aggregate(
    array_sort(collect_set(struct(seq IS NULL AS unordered, seq, kind, role, text))),
    struct(string(NULL) AS role, string(NULL) AS text),
    (message, event) -> struct(
        coalesce(event.role, message.role) AS role,
        CASE event.kind
            WHEN 'delta' THEN concat_ws('', message.text, event.text)
            WHEN 'edit' THEN coalesce(event.text, '')
            WHEN 'regenerate' THEN ''
        END AS text))
"""


def fold_events(events: DataFrame) -> DataFrame:
    """Replay events in `seq` order to get the final `role` and `text` per `conv_id` and `turn`.

    'delta' appends text, 'edit' replaces it, 'regenerate' clears it for subsequent deltas, and
    'delete' removes the message. Other kinds, including null, are ignored. Duplicate events are
    applied once. Null text is treated as empty, and a null role leaves the role unchanged. A null
    `seq` sorts last, and ties are broken by kind, role and text. A null `conv_id` or `turn` is a
    valid grouping key. Other columns are dropped.

    Events are grouped by turn, so a long conversation does not have to fit in a single task.
    """
    return (
        events.filter("kind IN ('delta', 'edit', 'regenerate', 'delete')")
        .groupBy("conv_id", "turn")
        .agg(expr(_FOLD_EVENTS_SQL).alias("message"))
        .selectExpr(
            "conv_id", "turn", "inline(filter(array(message), m -> m.text IS NOT NULL))"
        )
    )


def render(messages: DataFrame, turns_per_record: int = 256) -> DataFrame:
    """Render one record per `conv_id` and `part`, with `n_turns`, `formatted` and `loss_mask`.

    Part p starts at turn p * `turns_per_record`, which bounds record size regardless of
    conversation length. Concatenating the parts in order gives the full conversation. The mask
    lists the zero-based `start` and the `length`, in code points, of each assistant message.

    Null texts and roles are treated as empty, null turns go into a null part, and rows with the
    same turn are ordered by role and text. Other columns are dropped.
    """
    role, text = (coalesce(col(name), lit("")) for name in ("role", "text"))
    opener = concat(lit(_ROLE), _escape(role), lit(_TEXT))
    closer = lit(_END)
    for name, (start, end) in _MARKERS.items():
        opener = when(role == name, start).otherwise(opener)
        closer = when(role == name, end).otherwise(closer)
    fields = {"role": role, "body": _escape(text), "opener": opener, "closer": closer}
    turn = struct("turn", *[column.alias(name) for name, column in fields.items()])
    loss_mask_sql = """aggregate(
        turns,
        struct(0 AS end, cast(array() AS array<struct<start int, length int>>) AS spans),
        (done, t) -> struct(
            done.end + length(t.opener) + length(t.body) + length(t.closer) AS end,
            if(t.role = 'assistant',
               array_append(done.spans,
                            struct(done.end + length(t.opener) AS start, length(t.body) AS length)),
               done.spans) AS spans),
        done -> done.spans)"""
    return (
        messages.groupBy("conv_id", expr(f"turn DIV {turns_per_record} AS part"))
        .agg(array_sort(collect_list(turn)).alias("turns"))
        .selectExpr(
            "conv_id",
            "part",
            "size(turns) AS n_turns",
            "array_join(transform(turns, t -> t.opener || t.body || t.closer), '') AS formatted",
            f"{loss_mask_sql} AS loss_mask",
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted record into an array of (`role`, `text`) structs, one per turn."""

    def parse_turn(segment: Column) -> Column:
        role = substr(substring_index(segment, _TEXT, 1), lit(len(_ROLE) + 1))
        body = substring_index(segment, _TEXT, -1)
        for name, (start, _) in _MARKERS.items():
            rest = substr(segment, lit(len(start) + 1))
            role = when(segment.startswith(start), name).otherwise(role)
            body = when(segment.startswith(start), rest).otherwise(body)
        return struct(_unescape(role).alias("role"), _unescape(body).alias("text"))

    return transform(
        array_remove(split(formatted, _CLOSING_TOKEN_PATTERN), ""), parse_turn
    )


def masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Unescape the spans covered by the loss mask and concatenate them without a separator."""
    span_texts = transform(
        loss_mask,
        lambda span: _unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(span_texts, "")


def _escape(text: Column) -> Column:
    return _rewrite_if_has_bracket(text, regexp_replace(text, _CONTROL_START, r"$1\\"))


def _unescape(text: Column) -> Column:
    return _rewrite_if_has_bracket(
        text, regexp_replace(text, _CONTROL_START + r"\\", "$1")
    )


def _rewrite_if_has_bracket(text: Column, rewritten: Column) -> Column:
    """Use `rewritten` only if the text contains `<` or `[`, so most texts skip the regex."""
    return when(text.contains("<") | text.contains("["), rewritten).otherwise(text)
