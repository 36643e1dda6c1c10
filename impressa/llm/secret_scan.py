"""Secrets in texts: a keyword automaton, anchored patterns, embedded checksums.

One Aho-Corasick automaton holds the words and prefixes that a secret starts
with, and every run of four hexadecimal digits. A text is read once; only
where a keyword starts is that kind's regular expression tried, anchored there.
Since each match has to start with one of its keywords, this finds the same
leftmost non-overlapping matches as the expression alone would.

Kinds, in order:

``assign``   a password, secret, token or API key with a value of 8 or more characters
``access``   an access-key id, ``AKIA`` and capitals or digits, 16 or more in all
``hex``      32 or more lower-case hexadecimal digits
``checked``  a prefixed access token whose last six characters are the base-62
             CRC-32 of the thirty before them; others are no tokens and are left out

Positions count code points; ends are exclusive. Null and empty texts have no secrets.
"""

from __future__ import annotations

import re
import zlib
from functools import cache
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "checked")
FOUND = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_TOKEN_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
_PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "checked": re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum62(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


_ACCEPT = {
    "assign": lambda m: len(m[2]) >= 8,
    "access": lambda m: m.end() - m.start() >= 16,
    "hex": lambda m: m.end() - m.start() >= 32,
    "checked": lambda m: checksum62(m[1]) == m[2],
}


@cache
def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for word in _ASSIGN_WORDS:
        words.add_word(word, ("assign", len(word)))
    words.add_word("akia", ("access", 4))
    for word in _TOKEN_PREFIXES:
        words.add_word(word, ("checked", 4))
    for digits in product("0123456789abcdef", repeat=4):
        words.add_word("".join(digits), ("hex", 4))
    words.make_automaton()
    return words


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then by kind as listed."""
    if not text:
        return []
    # Lower-casing bytes changes A-Z only, so positions stay the same.
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    done = dict.fromkeys(KINDS, 0)
    found = []
    for last, (kind, length) in _automaton().iter(lowered):
        start = last + 1 - length
        if start < done[kind]:
            continue
        match = _PATTERNS[kind].match(text, start)
        if match:
            done[kind] = match.end()
            if _ACCEPT[kind](match):
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def hide_secrets(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret replaced by ``mark``."""
    spans = find_secrets(text)
    if not spans:
        return text
    kept, at = [], 0
    for _, start, end in spans:
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def scan(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, the array of what ``find_secrets`` finds in ``text``; it replaces a column of that name."""

    @F.pandas_udf(FOUND)
    def secrets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)])

    return docs.withColumn("secrets", secrets("text"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace the secrets inside ``text``; rows and columns stay as they are."""

    @F.pandas_udf("string")
    def hidden(texts: pd.Series) -> pd.Series:
        return texts.map(hide_secrets)

    return docs.withColumn("text", hidden("text"))


def span_list(secrets: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """``kind:start:end`` of the secrets of these kinds, joined by commas."""
    chosen = F.filter(secrets, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(secrets: Column, kind: str) -> Column:
    """How many of the secrets are of this kind."""
    return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")
