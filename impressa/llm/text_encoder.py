"""Texts to token ids with a tokenizer file, each distinct word encoded once.

Byte-pair tokenizers cut a text into pieces before they merge anything, and no
piece holds a single blank or line break together with what stands before it.
So a text can be cut at its single blanks and line breaks, words be looked up,
and their ids be joined: the same ids as for the text as a whole, in a fraction
of the time. Texts with runs of white space are encoded as a whole.

New words in Latin letters are merged by ``tiktoken``, with the ranks of the
same file; all else goes to the ``tokenizers`` library, which defines the result.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

_LATIN_WORD = re.compile(r"[ \n]?[\x21-\x7e\xa1-ɏ]+|\n")
_WORD_END = "\x01"
_BYTE_LEVEL_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _NotLatin(Exception):
    """The word has to be encoded together with its text."""


class _WordIds(dict):
    """Ids of words in Latin letters, merged on first use; the first ``most`` are kept."""

    def __init__(self, spec: dict, most: int):
        suffix = spec["model"].get("end_of_word_suffix") or ""
        shown = _shown_bytes()
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            ends = bool(suffix) and token.endswith(suffix)
            letters = token[: -len(suffix)] if ends else token
            if all(c in shown for c in letters):
                ranks[bytes(shown[c] for c in letters) + (_WORD_END.encode() if ends else b"")] = rank
        for special in spec["added_tokens"]:
            ranks.pop(special["content"].encode(), None)
        # Words of a vocabulary with word ends are cut here, and each piece is closed by a mark.
        self._cut = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]) if suffix else None
        pattern = f"[^{_WORD_END}]+{_WORD_END}" if suffix else _BYTE_LEVEL_PIECES
        self._merge = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._most = most

    def __missing__(self, word: str) -> bytes:
        if not _LATIN_WORD.fullmatch(word):
            raise _NotLatin
        pieces = "".join(p + _WORD_END for p in self._cut.findall(word.lower())) if self._cut else word
        ids = array("I", self._merge(pieces)).tobytes()
        if len(self) < self._most:
            self[word] = ids
        return ids


def _shown_bytes() -> dict[str, int]:
    """The character by which byte-level vocabularies show each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts as the ``tokenizers`` library does; remembers the ids of up to ``most_words`` words.

    A special token's name in a text gives that token, which is the library's default.
    """

    def __init__(self, path: str, most_words: int = 50_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content.lower() for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._words = _WordIds(json.loads(self._tokenizer.to_str()), most_words)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        folded = text.lower()
        if any(name in folded for name in self._special):
            return self._whole(text)
        try:
            words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if "\0" not in text else [text]
            return b"".join(map(self._words.__getitem__, words))
        except _NotLatin:
            return self._whole(text)

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str, most_words: int = 50_000) -> TextEncoder:
    """The encoder of this Python process for a tokenizer file and a number of words to remember."""
    return TextEncoder(path, most_words)
