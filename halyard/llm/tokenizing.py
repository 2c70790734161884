"""Token ids of whole texts under a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence

from pyspark import Broadcast
from pyspark.sql import SparkSession

# How this vocabulary's tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def shared_ranks(spark: SparkSession, path: str) -> Broadcast:
    """A rank file (about 50,000 entries), read once and sent to every
    executor, which need not have the file."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)})


def encoder(ranks: dict[bytes, int]) -> Callable[[Sequence[str | None]], list[list[int]]]:
    """A function that gives the ids of each of many texts; null counts as
    empty.  The end-of-text mark inside a text becomes its own id, as the
    vocabulary's tokenizer has it.  Make it once per task."""
    import tiktoken

    encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

    def encode(texts: Sequence[str | None]) -> list[list[int]]:
        return [encoding.encode(t, allowed_special="all") if END_OF_TEXT in t else encoding.encode_ordinary(t)
                for t in (t or "" for t in texts)]

    return encode
