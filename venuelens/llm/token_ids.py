"""Token ids of whole texts under a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _bytes_by_sign() -> dict[str, int]:
    """The sign that stands for each byte: printable ones for themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Tokens as bytes with their ids, if ids follow the order of the merges."""
    signs, vocabulary = _bytes_by_sign(), model["vocab"]
    merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
    if [vocabulary[token] for token in merged] != list(range(256, 256 + len(merged))):
        return None
    return {bytes(map(signs.__getitem__, token)): i for token, i in vocabulary.items() if i < 256 + len(merged)}


class TokenEncoder:
    """Ids as the file's own library gives them, without special tokens around the text.

    Plain byte-level files are run by a library with the same merges that takes a
    quarter of the time; all others, and texts it gives up on (a million spaces
    in a row), by ``tokenizers`` itself.
    """

    def __init__(self, definition: str) -> None:
        self.exact, self.quick = Tokenizer.from_str(definition), None
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        added = parts["added_tokens"]
        plain = (parts["normalizer"] is None and split.get("type") == "ByteLevel"
                 and split.get("use_regex", True) and not split.get("add_prefix_space")
                 and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
                 and not parts["model"].get("ignore_merges"))
        if plain and (ranks := _merge_ranks(parts["model"])):
            self.quick = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks,
                                           special_tokens={t["content"]: t["id"] for t in added})

    def ids(self, text: str) -> np.ndarray:
        if self.quick:
            try:
                return self.quick.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # the splitting pattern ran out of space
                pass
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
