"""Chat template for encoding turns as tokens and decoding them back.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Roles are percent-encoded. Text is escaped by inserting
a backslash into every ``<|``, including those that already have backslashes between the two characters. This prevents
control token injection and is fully reversible.
"""

import base64
import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

import tiktoken

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Control token ids are assigned after the vocabulary's ids, in this order.
_CONTROL_TOKENS = "<|endoftext|>", TURN_START, TURN_END
# Splits text before byte-level BPE merges are applied.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The encoder is slow on very long runs, so text is encoded in chunks, split before a word where possible.
_CHUNK_PATTERN = re.compile(r".{1,8192}(?= \S|\Z)|.{1,8192}", re.DOTALL)
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    """Escape ``text`` so that it contains no control tokens."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    """Restore text escaped by ``escape``."""
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def parse_turns(formatted: str) -> list[dict[str, str]]:
    """Parse a formatted conversation into the role and original text of each turn."""
    return [
        {"role": unquote(role), "text": unescape(text)}
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


class ChatTokenizer:
    """A byte-level BPE tokenizer built from the contents of a ``.tiktoken`` file and the template's control tokens."""

    def __init__(self, vocabulary_bytes: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary_bytes.splitlines())
        }
        self._control = {
            token: len(ranks) + i for i, token in enumerate(_CONTROL_TOKENS)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._control,
        )

    def encode_turn(
        self, role: str, text: str
    ) -> tuple[list[int], list[int], list[int]]:
        """Return the token ids of a turn's header, text and footer."""
        header = [self._control[TURN_START], *self._encode(quote(role, safe="") + "\n")]
        return (
            header,
            self._encode(escape(text)),
            [self._control[TURN_END], *self._encode("\n")],
        )

    def decode(self, token_ids: Sequence[int]) -> str:
        """Decode ``token_ids`` to text without unescaping it."""
        return self._encoding.decode(token_ids)

    def _encode(self, text: str) -> list[int]:
        return [
            token
            for chunk in _CHUNK_PATTERN.findall(text)
            for token in self._encoding.encode_ordinary(chunk)
        ]
