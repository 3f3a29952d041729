"""Tests for conversation prefix trees. All conversations are synthetic."""

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortmail.llm.chat_trees import (
    TURN_END,
    TURN_START,
    build_prefix_trees,
    escape,
    read_conversations,
    unescape,
)
from cohortmail.llm.queries import chat_round_trip
from cohortmail.sources.local import create_local_df
from tests.llm.support import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, digest
from tests.support import to_multiset
from tests.support import settings as session_settings

EDGE_CASE_FRAGMENTS = ["\\", "n", "<", "/", "turn>", "\n", TURN_START, TURN_END]


def make_turns_df(spark, rows):
    turns_df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "turns"], F.lit("extra"))
    )


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return make_turns_df(spark, rows[::-1])


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
def test_escaped_text_round_trips_and_contains_no_turn_markers(text):
    assert unescape(escape(text)) == text
    assert TURN_START not in escape(text) and TURN_END not in escape(text)


def test_shared_prefixes_are_deduplicated_and_tokens_attend_to_ancestors(spark, codec):
    system_turn = ("system", "Be brief.")
    hello_turn = ("user", "Hello there")
    conversations = {
        1: [system_turn, hello_turn, ("assistant", "Hi.")],
        2: [system_turn, ("user", "Bye"), ("assistant", "Hi.")],
        3: [system_turn, hello_turn, ("assistant", "Good day!"), ("user", "Thanks")],
        4: [system_turn, hello_turn],
        5: [system_turn, hello_turn, ("assistant", "Hi.")],
    }
    turns_df = make_conversations_df(spark, conversations)
    [tree] = build_prefix_trees(turns_df, codec).collect()
    standalone_trees = {
        t.conv_ids[0]: t
        for t in build_prefix_trees(turns_df, codec, max_conversations=1).collect()
    }
    assert tree.token_ids.count(codec.n_ids) == 7
    assert sorted(tree.conv_ids) == sorted(standalone_trees) == sorted(conversations)

    indices = np.arange(len(tree.token_ids))
    attention_mask = (indices <= indices[:, None]) & (
        indices[:, None] < tree.visible_until
    )
    for conv_id, end in zip(tree.conv_ids, tree.conv_ends, strict=True):
        path = np.flatnonzero(attention_mask[end - 1])
        for column in ("token_ids", "position_ids", "loss_mask"):
            assert (
                np.array(tree[column])[path].tolist()
                == standalone_trees[conv_id][column]
            )
        for position, token_index in enumerate(path):
            assert tree.position_ids[token_index] == position
            assert (
                np.flatnonzero(attention_mask[token_index]).tolist()
                == path[: position + 1].tolist()
            )


def test_skewed_first_turn_is_split_into_bounded_trees_across_partitions(spark, codec):
    conversations = {
        n: [("system", "Be brief."), ("user", f"Question {n}")] for n in range(2000)
    }
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        trees = build_prefix_trees(
            make_conversations_df(spark, conversations), codec, max_tokens=300
        )
        trees = trees.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(conv_id for tree in trees for conv_id in tree.conv_ids) == list(
        conversations
    )
    assert max(len(tree.token_ids) for tree in trees) <= 300
    assert len(trees) < 100
    assert len({tree.task for tree in trees}) > 4


def test_duplicate_conversations_share_one_tree_and_round_trip(spark, codec):
    turns = [("user", "Count."), ("assistant", " one two" * 2500)]
    turns_df = make_conversations_df(spark, dict.fromkeys(range(250), turns))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        trees_df = build_prefix_trees(turns_df, codec, max_tokens=20_000)
        assert trees_df.count() == 1
        actual = to_multiset(read_conversations(trees_df, codec).drop("formatted"))
    assert actual == to_multiset(
        (conv_id, turns, turns[1][1]) for conv_id in range(250)
    )


def test_edge_case_turns_round_trip(spark, codec):
    long_text = "long \\ answer " * 100_000
    rows = [
        (1, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_FRAGMENTS])
    ]
    rows += [(2, n, role, "x") for n, role in enumerate([None, *EDGE_CASE_FRAGMENTS])]
    rows += [
        (3, None, "user", "last"),
        (3, 1, "user", "b"),
        (3, 1, "user", "a"),
        (3, 1, "user", "a"),
    ]
    rows += [(4, 0, "assistant", long_text), (None, 0, "user", "lost")]
    texts = [text or "" for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_FRAGMENTS]]

    decoded_df = read_conversations(
        build_prefix_trees(make_turns_df(spark, rows), codec), codec
    )
    assert to_multiset(decoded_df.drop("formatted")) == to_multiset(
        [
            (1, [("assistant", text) for text in texts], "".join(texts)),
            (2, [(role, "x") for role in ["", *EDGE_CASE_FRAGMENTS]], ""),
            (3, [("user", text) for text in ("a", "a", "b", "last")], ""),
            (4, [("assistant", long_text)], long_text),
        ]
    )
    assert read_conversations(
        build_prefix_trees(make_turns_df(spark, []), codec), codec
    ).isEmpty()


def test_report_hashes_match_generated_conversations(spark, medium_dir):
    turns_df = spark.read.parquet(f"{medium_dir}/conversations.parquet")
    conversations = defaultdict(list)
    for row in turns_df.orderBy("turn").collect():
        conversations[row.conv_id].append(row)

    def build_expected_row(conv_id, turns):
        transcript = "".join(f"{turn.role}\n{turn.text}\n" for turn in turns)
        assistant_text = "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )
        formatted = "".join(
            f"<turn>{turn.role}\n{escape(turn.text)}</turn>" for turn in turns
        )
        return (
            conv_id,
            len(turns),
            digest(transcript),
            len(assistant_text),
            digest(assistant_text),
            len(formatted),
        )

    assert to_multiset(chat_round_trip(turns_df)) == to_multiset(
        build_expected_row(*item) for item in conversations.items()
    )
