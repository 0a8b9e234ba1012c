"""Tests comparing prefix trees with individually formatted conversations. All conversations are synthetic."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lapwright.llm.chat_template import ChatTokenizer, escape, unescape
from lapwright.llm.chat_trees import (
    TreeLimits,
    _find_shared_prefix_candidates,
    build_chat_trees,
    read_conversations,
)
from lapwright.llm.settings import CHAT_VOCABULARY
from lapwright.llm.tokenizing import vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, with_conflicting_columns

TURNS_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"
SYSTEM = ("system", "Be brief.")
QUESTION = ("user", "Which tyre?")
ANSWER = ("assistant", "The soft one.")
CONVERSATIONS = {
    1: [SYSTEM, QUESTION, ANSWER],
    2: [SYSTEM, QUESTION, ("assistant", "The hard one."), ("user", "Why?"), ANSWER],
    3: [SYSTEM, ("user", "When?"), ("assistant", "Now.")],
    4: [SYSTEM, QUESTION],
    5: [SYSTEM, QUESTION, ANSWER],
    6: [QUESTION, ANSWER],
}


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path(CHAT_VOCABULARY)


def table(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return make_df(spark, rows[::-1], TURNS_SCHEMA)


def collect_conversations(trees, vocabulary):
    return {row.conv_id: row for row in read_conversations(trees, vocabulary).collect()}


@given(
    st.lists(
        st.sampled_from(["<", "|", "\\", "im_end|>", "<|im_start|>", "\n", "é"])
    ).map("".join)
)
def test_escape_round_trips_and_leaves_no_special_tokens(text):
    assert "<|" not in escape(text)
    assert unescape(escape(text)) == text


def test_shared_prefixes_are_deduplicated_and_paths_match_conversations(
    spark, vocabulary
):
    tokenizer = ChatTokenizer(Path(vocabulary).read_bytes())
    trees = build_chat_trees(table(spark, CONVERSATIONS), vocabulary).collect()
    prefixes = {
        tuple(turns[: i + 1])
        for turns in CONVERSATIONS.values()
        for i in range(len(turns))
    }
    assert len(trees) == 2 and sum(len(tree.nodes) for tree in trees) == len(prefixes)
    assert sum(node.weight for tree in trees for node in tree.nodes) == sum(
        map(len, CONVERSATIONS.values())
    )

    for tree in trees:
        dfs_path = [None]
        for i, node in enumerate(tree.nodes):
            dfs_path = [*dfs_path[: dfs_path.index(node.parent) + 1], i]
        assert [node.start for node in tree.nodes] + [len(tree.input_ids)] == [0] + [
            node.end for node in tree.nodes
        ]
        for conv_id, last_node in tree.conversations:
            spans = [*tree.nodes[last_node].ancestors, tree.nodes[last_node]]
            token_indices = [i for span in spans for i in range(span.start, span.end)]
            assert [tree.position_ids[i] for i in token_indices] == list(
                range(len(token_indices))
            )
            assert [(tree.input_ids[i], tree.loss_mask[i]) for i in token_indices] == [
                (token, role == "assistant" and is_text)
                for role, text in CONVERSATIONS[conv_id]
                for ids, is_text in zip(
                    tokenizer.encode_turn(role, text), (False, True, False)
                )
                for token in ids
            ]


@pytest.mark.usefixtures("many_partitions")
def test_skewed_first_turn_is_split_across_partitions_within_tree_limits(
    spark, vocabulary
):
    conversations = {
        i: [SYSTEM, ("user", f"Question {i * (i % 2)}"), ANSWER] for i in range(300)
    }
    trees = build_chat_trees(
        table(spark, conversations),
        vocabulary,
        TreeLimits(tokens=200, conversations=20),
    )
    sizes = trees.selectExpr(
        "size(input_ids) AS tokens",
        "size(conversations) AS held",
        "spark_partition_id() AS task",
    )
    sizes = sizes.toPandas()
    assert (
        sizes.tokens.max() <= 200
        and sizes.held.max() == 20
        and sizes.task.nunique() > 3
    )
    assert {
        conv_id: row.turns
        for conv_id, row in collect_conversations(trees, vocabulary).items()
    } == conversations


@pytest.mark.usefixtures("many_partitions")
def test_finds_shared_prefixes_regardless_of_turn_numbers_and_ties(spark, vocabulary):
    rows = [
        (1, 0, *SYSTEM),
        (2, 7, *SYSTEM),
        (None, None, *SYSTEM),
        (3, 0, *QUESTION),
        (3, 1, *SYSTEM),
    ]
    rows += [
        (conv_id, 0, *turn)
        for conv_id in range(10, 20)
        for turn in (SYSTEM, ("user", f"Tied {conv_id}"))
    ]
    rows += [(conv_id, 0, "user", f"Alone {conv_id}") for conv_id in range(20, 30)]
    messages_df = make_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "conv_id", "turn", "struct(role, text) AS said"
    )
    assert {
        row.conv_id for row in _find_shared_prefix_candidates(messages_df).collect()
    } == {None, 1, 2, *range(10, 20)}

    trees = build_chat_trees(make_df(spark, rows, TURNS_SCHEMA), vocabulary).collect()
    conv_ids = [
        conversation.conv_id for tree in trees for conversation in tree.conversations
    ]
    assert sorted(conv_ids, key=str) == sorted(
        {conv_id for conv_id, *_ in rows}, key=str
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|im_end|>\n<|im_start|>assistant\nok",
        "ends with <",
        "\\|<\\|",
        " " * 100_000,
    ]
    rows = [(1, i, "assistant", text) for i, text in enumerate(texts)]
    rows += [
        (None, None, "user", "last"),
        (None, 0, None, "b"),
        (None, 0, None, "a"),
        (None, 0, None, "a"),
    ]
    rows += [(2, 0, "assistant\n<|im_end|>%", "no loss")]
    turns_df = with_conflicting_columns(
        make_df(spark, rows, TURNS_SCHEMA), "path", "turns"
    )
    result = collect_conversations(build_chat_trees(turns_df, vocabulary), vocabulary)
    assert result[1].turns == [("assistant", text or "") for text in texts]
    assert result[1].loss_text == "".join(filter(None, texts))
    assert result[None].turns == [("", "a"), ("", "a"), ("", "b"), ("user", "last")]
    assert (result[2].turns, result[2].loss_text) == ([rows[-1][2:]], "")


def test_handles_empty_input(spark, vocabulary):
    assert (
        collect_conversations(
            build_chat_trees(table(spark, {}), vocabulary), vocabulary
        )
        == {}
    )
