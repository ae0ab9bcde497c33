"""Encode and decode turns with the chat template ``<|im_start|>role\\ntext<|im_end|>\\n``.

The two special tokens use the first ids after the vocabulary, so no input text can produce them.
Their strings are still escaped in the input so that decoded output is safe to tokenize again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

from tallymill.llm.tokens import Vocabulary

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def escape(text: str) -> str:
    """Escape special tokens by inserting a backslash into every ``<|``, ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass(frozen=True)
class EncodedTurn:
    """A turn's token ids, packed as bytes for fast comparison, and its loss mask range."""

    packed: bytes
    learned: range

    @property
    def ids(self) -> np.ndarray:
        return np.frombuffer(self.packed, np.int32)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template whose loss mask selects the text of ``learned_role`` turns.

    If ``learn_turn_end`` is set, the mask also includes their end-of-turn tokens.
    """

    vocabulary: Vocabulary
    learned_role: str = "assistant"
    learn_turn_end: bool = False

    @property
    def markers(self) -> dict[int, str]:
        """Return the start-of-turn and end-of-turn special tokens, keyed by token id."""
        return {self.vocabulary.size: TURN_START, self.vocabulary.size + 1: TURN_END}

    def encode(self, role: str, text: str) -> EncodedTurn:
        """Tokenize each part of a turn separately so no token crosses a loss mask boundary."""
        start_id, end_id = self.markers
        escaped_role = role.replace("%", "%25").replace("\n", "%0A")
        header = np.append(start_id, self._ids(escaped_role + "\n"))
        body = self._ids(text)
        num_loss_tokens = (
            len(body) + self.learn_turn_end if role == self.learned_role else 0
        )
        token_ids = np.concatenate([header, body, [end_id], self._ids("\n")]).astype(
            np.int32
        )
        return EncodedTurn(
            token_ids.tobytes(), range(len(header), len(header) + num_loss_tokens)
        )

    def render(self, token_ids: np.ndarray) -> str:
        """Decode any token id sequence to formatted text, keeping special tokens and escapes."""
        markers, parts, start = self.markers, [], 0
        for index in np.flatnonzero(token_ids >= self.vocabulary.size):
            parts += [
                self.vocabulary.decode(token_ids[start:index]),
                markers[token_ids[index]],
            ]
            start = index + 1
        return "".join(parts) + self.vocabulary.decode(token_ids[start:])

    def parse(self, formatted_turn: str) -> tuple[str, str]:
        """Parse a rendered turn into its role and text."""
        content = formatted_turn.removeprefix(TURN_START).removesuffix(TURN_END + "\n")
        role, _, text = unescape(content).partition("\n")
        return role.replace("%0A", "\n").replace("%25", "%"), text

    def _ids(self, text: str) -> np.ndarray:
        return self.vocabulary.encode(escape(text))
