"""A byte-level BPE vocabulary, broadcast to executors for tokenization."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import tiktoken
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern. BPE merges apply only within each matched piece.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_PIECE_BYTES = 2_000


class Vocabulary:
    """A byte-level BPE encoder that matches the ``tokenizers`` library and adds no special tokens.

    The vocabulary file is read on the driver, by default from ``TOKENIZER_DIR``, and broadcast.
    Special-token strings are encoded as ordinary text, so documents cannot inject special tokens.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        self.size = Tokenizer.from_str(config_json).get_vocab_size()

        tiktoken_encoding = tiktoken.Encoding(
            path,
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=_build_merge_ranks(config),
            special_tokens={
                token["content"]: token["id"] for token in config["added_tokens"]
            },
        )
        fallback_tokenizer = Tokenizer.from_str(
            json.dumps({**config, "added_tokens": []})
        )
        self._fast = spark.sparkContext.broadcast(tiktoken_encoding)
        self._steady = spark.sparkContext.broadcast(fallback_tokenizer)

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as uint32 token ids.

        Both backends produce the same ids. ``tiktoken`` is four times as fast but quadratic in
        piece length, so texts that may contain a very long piece fall back to ``tokenizers``.
        """
        if len(text) > _LONG_PIECE_BYTES and _max_word_bytes(text) > _LONG_PIECE_BYTES:
            encoded = self._steady.value.encode(text, add_special_tokens=False)
            return np.array(encoded.ids, np.uint32)
        return self._fast.value.encode_to_numpy(text, disallowed_special=())

    def decode(self, ids: ArrayLike) -> str:
        """Decode token ids back into text."""
        return self._fast.value.decode(np.asarray(ids).tolist())


def _build_merge_ranks(config: dict) -> dict[bytes, int]:
    """Map each token's bytes to its id, after validating that ids follow merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not is_byte_level or pre_tokenizer["add_prefix_space"] or config["normalizer"]:
        raise ValueError(
            "The vocabulary must be byte-level BPE that takes texts as they are."
        )
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError("The vocabulary's ids must follow the order of its merges.")

    # The file maps printable Latin-1 bytes to themselves and the rest to code points from U+0100.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(256) if byte not in printable]
    codepoint_to_byte = {256 + i: byte for i, byte in enumerate(non_printable)}
    special_ids = {token["id"] for token in config["added_tokens"]}
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank not in special_ids
    }


def _max_word_bytes(text: str) -> int:
    """Return the longest word's byte length, splitting at spaces after visible ASCII characters."""
    data = np.frombuffer(text.encode(), np.int8)
    word_ends = np.flatnonzero((data[1:] == ord(" ")) & (data[:-1] > ord(" ")))
    return int(np.diff(word_ends, prepend=0, append=len(data)).max())
