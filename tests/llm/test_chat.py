"""Test chat event replay and lossless template round trips. All chat turns are synthetic."""

import random

from pyspark.sql.functions import col

from outturn.llm import chat
from tests.support import assert_same_rows, get_physical_plan, table, collect_tuples

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    *"<>[]\\/s \n🙂",
    "</s>",
    "[INST]",
    "[/INST]",
    "<SYS>>",
    "</SYS>>",
    "[TEXT]",
    "/ROLE]",
]


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    events = [
        (1, 0, 1, "delta", "user", "Helo"),
        (1, 0, 9, "edit", None, "Hello"),
        (1, 1, 2, "delta", "assistant", "Go away"),
        (1, 1, 3, "regenerate", None, None),
        (1, 1, 4, "delta", None, "Hi"),
        (1, 1, 4, "delta", None, "Hi"),
        (1, 1, 5, "delta", None, None),
        (1, 1, 6, "delta", None, " there"),
        (1, 1, 7, "rating", None, "good"),
        (1, 1, 8, None, None, "?"),
        (1, 1, None, "delta", None, "!"),
        (1, 2, 10, "delta", "user", "Oops"),
        (1, 2, 11, "delete", None, None),
        (None, None, 1, "delta", None, "b"),
        (None, None, 1, "delta", None, "a"),
        (2, 0, 1, "delta", "user", None),
    ]
    random.Random(0).shuffle(events)
    events_df = table(spark, EVENT_SCHEMA, events).selectExpr(
        "*", "0 AS message", "0 AS event", "0 AS m"
    )
    expected = [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hi there!"),
        (None, None, None, "ab"),
        (2, 0, "user", ""),
    ]
    assert_same_rows(chat.fold_events(events_df), expected)


def test_template_escapes_only_control_strings(spark):
    turns = [
        ("system", "a<b \\n"),
        ("user", "[INST]"),
        ("assistant", "🙂</s>"),
        ("tool", "7"),
    ]
    messages_df = table(
        spark,
        MESSAGE_SCHEMA,
        [(1, turn, *message) for turn, message in enumerate(turns)],
    )
    (record,) = chat.render(
        messages_df.selectExpr("*", "5 AS part", "5 AS turns")
    ).collect()
    assert record.formatted == (
        r"<<SYS>>a<b \n<</SYS>>[INST][\INST][/INST]<s>🙂<\/s></s>[ROLE]tool[TEXT]7[/ROLE]"
    )
    assert [
        record.formatted[start:][:length] for start, length in record.loss_mask
    ] == [r"🙂<\/s>"]


def test_random_turns_round_trip_and_long_conversation_is_split(spark):
    rng = random.Random(1)
    roles = ["system", "user", "assistant", "assistant", "[TEXT]<", None]
    texts = [None, "", "long " * 200_000]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) for _ in range(3000)
    ]
    turns = [(rng.choice(roles), text) for text in texts]
    rendered_df = chat.render(
        table(
            spark, MESSAGE_SCHEMA, [(1, n, *message) for n, message in enumerate(turns)]
        )
    )
    formatted = col("formatted")
    mask = col("loss_mask")
    parsed_df = rendered_df.select(
        chat.parse_turns(formatted), chat.masked_text(formatted, mask)
    )
    parts = collect_tuples(parsed_df.orderBy("part"))
    assert max(len(part) for part, _ in parts) == 256
    actual = [(turn["role"], turn["text"]) for part, _ in parts for turn in part]
    assert actual == [(role or "", text or "") for role, text in turns]
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    assert "".join(masked for _, masked in parts) == assistant_text


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert chat.render(chat.fold_events(table(spark, EVENT_SCHEMA, []))).collect() == []
    events_df = table(spark, EVENT_SCHEMA, [(1, 0, 0, "delta", "user", "Hi")])
    plan = get_physical_plan(chat.render(chat.fold_events(events_df)))
    assert not [name for name in ("Python", "Pandas", "Arrow") if name in plan]
