"""Encoding with public tokenizer files inside Spark tasks.

The vocabulary file is read once where the job is planned and broadcast (a few MB), so
executors need no copy of their own.  Texts are cut at places where no token can span the
cut, and the ids of recently seen segments are remembered: natural text repeats its words,
so most segments are looked up instead of merged again.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

#: Remembered segments per Python worker, about 40 MB; the memory is emptied when full.
MEMORY_SEGMENTS = 200_000
#: White space is only cut before a blank, tab or line end that follows other text.
_SEGMENT = re.compile(r"\s*\S+|\s+")
#: Control characters that Python counts as white space and the vocabularies do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: The published split rule of byte-level BPE vocabularies.
_BYTE_LEVEL_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                     r"""|\s+(?!\S)|\s+""")
#: The published split rule of the vocabularies with word ends.
_WORD_SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+""")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _fast_encoding(ranks: dict[bytes, int], split: str, special: dict[str, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("file", pat_str=split, mergeable_ranks=ranks, special_tokens=special)


class ByteLevelEncoder:
    """Ids of texts under a byte-level BPE file, equal to those of the tokenizers library.

    Ids are returned as consecutive little-endian unsigned 32-bit numbers.
    """

    def __init__(self, content: bytes):
        spec = json.loads(content)
        split = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError("not a plain byte-level BPE vocabulary")
        symbols = _byte_of_symbol()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.encoding = _fast_encoding(
            {bytes(symbols[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()
             if piece not in special}, _BYTE_LEVEL_SPLIT, special)
        self.memory: dict[str, bytes] = {}

    def _remember(self, segment: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(segment)).tobytes()
        if len(segment) < 64:
            if len(self.memory) >= MEMORY_SEGMENTS:
                self.memory.clear()
            self.memory[segment] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _SEPARATORS.search(text) or self.special.search(text):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        known, new = self.memory.get, self._remember
        return b"".join([known(s) or new(s) for s in _SEGMENT.findall(text)])


class WordCounter:
    """Token counts under a lower-casing BPE file with word ends, equal to the tokenizers library's.

    No token of such a vocabulary holds white space, so a text's count is the sum over its
    words.  Words of plain Latin letters are merged by an equivalent rank table in which a
    NUL byte stands for the end of a word; all others go through the library itself.
    """

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_str(content.decode("utf-8"))
        model, symbols = json.loads(content)["model"], _byte_of_symbol()
        end = model["end_of_word_suffix"]
        ranks = {bytes([b]): b for b in range(256)} | {bytes([b, 0]): 256 + b for b in range(256)}
        for merge in model["merges"]:
            piece = "".join(merge.split(" ") if isinstance(merge, str) else merge)
            closed = piece.endswith(end)
            raw = bytes(symbols[c] for c in piece.removesuffix(end)) + b"\0" * closed
            ranks.setdefault(raw, len(ranks))
        self.encoding = _fast_encoding(ranks, "[^\0]+\0", {})
        self.memory: dict[str, int] = {}

    def _remember(self, word: str) -> int:
        if max(word) < "\u0180" and "\0" not in word and "\u0130" not in word and "<|" not in word:
            word_pieces = _WORD_SPLIT.findall(word.lower())
            n = len(self.encoding.encode_ordinary("\0".join(word_pieces) + "\0")) if word_pieces else 0
        else:
            n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) < 64:
            if len(self.memory) >= MEMORY_SEGMENTS:
                self.memory.clear()
            self.memory[word] = n
        return n

    def count(self, text: str) -> int:
        if _SEPARATORS.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        known, new = self.memory.get, self._remember
        return sum([known(w) or new(w) for w in text.split()])


@lru_cache(maxsize=2)
def byte_level_encoder(content: bytes) -> ByteLevelEncoder:
    return ByteLevelEncoder(content)


@lru_cache(maxsize=2)
def word_counter(content: bytes) -> WordCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCounter(content)
