"""Byte-level BPE ids of whole texts from a tokenizers file.

The vocabulary and its merge order are read from the file and merged by tiktoken,
which gives the same ids as the tokenizers library in a third of the time or less.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level tokenizers split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes and decodes as the tokenizers library does with the file, without added special tokens.

    Ids are little-endian unsigned 32-bit integers in ``bytes``.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        split, added = layout["pre_tokenizer"] or {}, layout["added_tokens"]
        if layout["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{path} has special tokens that depend on their surroundings")
        vocabulary = layout["model"]["vocab"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in layout["model"]["merges"])
        merged = [vocabulary[a + b] for a, b in pairs]
        if merged != sorted(merged):
            raise ValueError(f"{path} does not number its tokens in merge order")
        byte_of = {char: byte for byte, char in enumerate(byte_characters())}
        specials = {token["content"]: token["id"] for token in added}
        ranks = {bytes(byte_of[char] for char in token): number for token, number in vocabulary.items() if token not in specials}
        self.merger = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = {content: packed([number]) for content, number in specials.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
        by_number = {number: token for token, number in ranks.items()} | {number: content.encode() for content, number in specials.items()}
        self.token_bytes = [by_number.get(number, b"") for number in range(max(by_number) + 1)]

    def split_special(self, text: str) -> list[str]:
        """The text cut around the special tokens written in it."""
        return self.special_pattern.split(text) if self.special_pattern else [text]

    def encode(self, text: str) -> bytes:
        """Ids of the whole text; special tokens written in it become their ids."""
        return b"".join(self.special.get(part) or self.encode_plain(part) for part in self.split_special(text))

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens."""
        return self.merger.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes() if text else b""

    def decode(self, ids: bytes) -> str:
        """The text of the ids, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return [chr(byte if byte in printable else 256 + others.index(byte)) for byte in range(256)]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, made once."""
    return TextEncoder(path)
