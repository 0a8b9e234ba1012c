"""Pack conversations into prefix trees, so that a model processes their shared leading turns only once.

A tree is one training example. Its nodes are turns, laid out depth-first in ``input_ids``. ``position_ids`` count along
each conversation's own path, and ``loss_mask`` marks the assistant's text. A token attends to the earlier tokens of
its node and to the node's ``ancestors``, which are intervals of ``input_ids``. A node's ``weight`` is the number of
conversations that include it; weighting its loss by that count reproduces the loss of the separate conversations.

Sorting conversations by their turns groups those with a shared prefix, in depth-first order. The sort is
range-partitioned to handle skew: a first turn shared by a third of all conversations is spread over many tasks and
repeated once per tree. A conversation with a unique first turn forms its own tree. These are identified up front by
hash, so their turns are collected but skip the global sort.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lapwright.llm.chat_template import ChatTokenizer, parse_turns, unescape
from lapwright.llm.tokenizing import cache_per_worker
from lapwright.operators.frames import join_null_safe, lookup
from lapwright.runtime import materialise_as_parquet

_INTERVAL_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_NODE_FIELDS = [
    *_INTERVAL_FIELDS,
    ("parent", pa.int32()),
    ("weight", pa.int32()),
    ("ancestors", pa.list_(pa.struct(_INTERVAL_FIELDS))),
]
TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(pa.struct(_NODE_FIELDS)),
        "conversations": pa.list_(
            pa.struct([("conv_id", pa.int64()), ("last_node", pa.int32())])
        ),
    }
)
CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "formatted": pa.string(),
        "turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
        "loss_text": pa.string(),
        "n_tokens": pa.int64(),
    }
)

_TOKENS_PER_BATCH = 200_000


@dataclass(frozen=True)
class TreeLimits:
    """Maximum tokens and conversations per tree. A conversation that exceeds the token limit gets its own tree."""

    tokens: int = 16_384
    conversations: int = 1024


def build_chat_trees(
    turns: DataFrame,
    vocabulary_path: str,
    limits: TreeLimits = TreeLimits(),
    target_role: str = "assistant",
) -> DataFrame:
    """Build ``TREE_SCHEMA`` rows from ``conv_id``, ``turn``, ``role`` and ``text``.

    ``tree_id`` is the tree's first ``conv_id``. A null text or role is treated as empty. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form
    one conversation. Nothing is truncated, so each conversation must fit in a task. Other columns are ignored.
    """
    get_tokenizer = cache_per_worker(
        turns.sparkSession, ChatTokenizer, Path(vocabulary_path).read_bytes()
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
        tree = _PrefixTree(get_tokenizer(), target_role, limits)
        for conversation in _iter_rows(batches):
            if not tree.add(**conversation):
                yield tree.row(), len(tree.input_ids)
                tree = _PrefixTree(get_tokenizer(), target_role, limits)
                tree.add(**conversation)
        if tree.conversations:
            yield tree.row(), len(tree.input_ids)

    message_columns = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    ]
    turns = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        "turn",
        struct(*message_columns).alias("said"),
    )
    candidate_ids = materialise_as_parquet(_find_shared_prefix_candidates(turns))
    singletons, candidates = (
        _collect_turns(join_null_safe(turns, candidate_ids, ["conv_id"], how))
        for how in ("anti", "semi")
    )
    keyed = candidates.withColumn(
        "path", transform("turns", lambda turn: xxhash64(turn))
    )
    sorted_candidates = (
        keyed.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .drop("path")
    )
    return sorted_candidates.union(singletons).mapInArrow(
        lambda batches: _batch_rows(build_trees(batches), TREE_SCHEMA),
        from_arrow_schema(TREE_SCHEMA),
    )


def read_conversations(trees: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode ``trees`` into ``CONVERSATION_SCHEMA`` rows, using the tokens each conversation's last turn can attend to.

    ``turns`` are parsed from the ``formatted`` text, and ``loss_text`` is all text under the loss mask, unescaped.
    """
    get_tokenizer = cache_per_worker(
        trees.sparkSession, ChatTokenizer, Path(vocabulary_path).read_bytes()
    )

    def decode_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, int]]:
        decode = get_tokenizer().decode
        for input_ids, loss_mask, nodes, conversations in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            input_ids = input_ids.values.to_numpy()
            loss_mask = loss_mask.values.to_numpy(False)
            nodes = nodes.as_py()
            for conversation in conversations.as_py():
                last_node = nodes[conversation["last_node"]]
                token_indices = np.concatenate(
                    [
                        np.arange(span["start"], span["end"])
                        for span in [*last_node["ancestors"], last_node]
                    ]
                )
                token_ids = input_ids[token_indices].tolist()
                formatted = decode(token_ids)
                loss_spans = np.flatnonzero(
                    np.diff(loss_mask[token_indices], prepend=False, append=False)
                ).reshape(-1, 2)
                row = {
                    "conv_id": conversation["conv_id"],
                    "formatted": formatted,
                    "turns": parse_turns(formatted),
                    "loss_text": "".join(
                        unescape(decode(token_ids[start:end]))
                        for start, end in loss_spans
                    ),
                    "n_tokens": len(token_ids),
                }
                yield row, len(token_ids)

    projected_trees = trees.select("input_ids", "loss_mask", "nodes", "conversations")
    return projected_trees.mapInArrow(
        lambda batches: _batch_rows(decode_conversations(batches), CONVERSATION_SCHEMA),
        from_arrow_schema(CONVERSATION_SCHEMA),
    )


def _find_shared_prefix_candidates(turns: DataFrame) -> DataFrame:
    """Return the ``conv_id`` of each conversation that may share its first turn. All turns tied for first count."""
    rank_expr = "rank() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST) AS place"
    hashed_turns = turns.selectExpr("conv_id", "turn", "xxhash64(said) AS opening")
    first_turns = hashed_turns.selectExpr("conv_id", "opening", rank_expr).where(
        "place = 1"
    )
    shared_hashes = first_turns.groupBy("opening").count().where("count > 1")
    return lookup(first_turns, shared_hashes, ["opening"], "semi").select("conv_id")


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect the ordered ``turns`` of each ``conv_id``. Grouping by the join key avoids an extra shuffle."""
    sorted_turns = array_sort(collect_list(struct(isnull("turn"), "turn", "said")))[
        "said"
    ]
    return (
        turns.groupBy("_key")
        .agg(sorted_turns.alias("turns"))
        .select("_key.conv_id", "turns")
    )


class _PrefixTree:
    """A prefix tree built from conversations in sorted order, so each can only branch off the previous one's path."""

    def __init__(self, tokenizer: ChatTokenizer, target_role: str, limits: TreeLimits):
        self._tokenizer = tokenizer
        self._trained_role = target_role
        self._limits = limits
        self._path: list[tuple[dict, int]] = []
        self.input_ids = []
        self.position_ids = []
        self.loss_mask = []
        self.nodes = []
        self.conversations = []

    def add(self, conv_id: int | None, turns: list[dict]) -> bool:
        """Try to add a conversation. A non-empty tree returns False if it shares no prefix or would exceed a limit."""
        prefix_length = 0
        while (
            prefix_length < min(len(turns), len(self._path))
            and turns[prefix_length] == self._path[prefix_length][0]
        ):
            prefix_length += 1
        if self.conversations and (
            not prefix_length or len(self.conversations) >= self._limits.conversations
        ):
            return False
        encoded_turns = [
            self._tokenizer.encode_turn(**turn) for turn in turns[prefix_length:]
        ]
        total_tokens = len(self.input_ids) + sum(
            len(part) for parts in encoded_turns for part in parts
        )
        if self.conversations and encoded_turns and total_tokens > self._limits.tokens:
            return False

        del self._path[prefix_length:]
        for turn, parts in zip(turns[prefix_length:], encoded_turns):
            self._extend_path(turn, *parts)
        for _, node_index in self._path:
            self.nodes[node_index]["weight"] += 1
        self.conversations.append({"conv_id": conv_id, "last_node": self._path[-1][1]})
        return True

    def row(self) -> dict:
        """Return the tree as a row matching ``TREE_SCHEMA``."""
        return {"tree_id": self.conversations[0]["conv_id"]} | {
            name: getattr(self, name) for name in TREE_SCHEMA.names[1:]
        }

    def _extend_path(
        self,
        turn: dict,
        header_ids: list[int],
        text_ids: list[int],
        footer_ids: list[int],
    ) -> None:
        parent_index, position, ancestors = None, 0, []
        if self._path:
            parent_index = self._path[-1][1]
            parent = self.nodes[parent_index]
            position = self.position_ids[parent["end"] - 1] + 1
            ancestors = list(parent["ancestors"])
            start_span = (
                ancestors.pop()
                if ancestors and ancestors[-1]["end"] == parent["start"]
                else parent
            )
            ancestors.append({"start": start_span["start"], "end": parent["end"]})

        start = len(self.input_ids)
        is_target = turn["role"] == self._trained_role
        self.input_ids += header_ids + text_ids + footer_ids
        end = len(self.input_ids)
        self.position_ids += range(position, position + end - start)
        self.loss_mask += (
            [False] * len(header_ids)
            + [is_target] * len(text_ids)
            + [False] * len(footer_ids)
        )
        self._path.append((turn, len(self.nodes)))
        self.nodes.append(
            {
                "start": start,
                "end": end,
                "parent": parent_index,
                "weight": 0,
                "ancestors": ancestors,
            }
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _batch_rows(
    sized_rows: Iterable[tuple[dict, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group (row, token count) pairs into record batches of bounded size."""
    rows, batch_tokens = [], 0
    for row, n_tokens in sized_rows:
        rows.append(row)
        batch_tokens += n_tokens
        if batch_tokens >= _TOKENS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_tokens = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)
