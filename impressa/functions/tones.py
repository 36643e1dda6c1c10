"""Standard placement of Vietnamese tone marks in search terms.

Users type the same word with the tone mark on different vowels (``hoà`` and
``hòa``), in composed or decomposed Unicode. Moving every tone mark to one
standard position lets spelling variants count together. The rules work on the
decomposed (NFD) text, are case-insensitive, and are applied in order, each as
one left-to-right replace-all pass:

1. a tone followed by a run of vowels (a e i o u y) or shape marks moves to the
   end of that run;
2. a tone right after the character that follows a shape mark moves before
   that character;
3. a tone after i, o, u or y that follows a or e moves before that vowel;
4. likewise after i, u or y that follows o or y;
5. a tone after a, e, i, o or u that follows a u not preceded by q moves right
   after the u;
6. a tone after a, e, i, o, u or y that follows an i not preceded by g moves
   right after the i;
7. (traditional style only) a tone after a, e, o or y that follows an o or u
   not preceded by q, at the end of a word, moves right after the o or u.

The result is composed (NFC) or, on request, decomposed (NFD). Nothing is
trimmed and case is kept; '' and null pass through. There is no language
check, so words of other languages may change too.

On Spark the work runs in a vectorised pandas UDF on already aggregated rows:
roll up on raw terms first, standardise the few distinct terms, then merge.
"""

from __future__ import annotations

import functools
import unicodedata
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tone marks: grave, acute, tilde, hook above, dot below.
TONES = "\u0300\u0301\u0303\u0309\u0323"
# Shape marks: circumflex, breve, horn.
SHAPES = "\u0302\u0306\u031b"


@dataclass(frozen=True)
class Hop:
    """A tone moves before the character it follows, depending on what stands before that."""

    after: str  # the character before has to be one of these
    over: str = ""  # the characters that a tone moves over; any if empty
    unless: str = ""  # what may not stand before both
    word_end: bool = False  # only where no letter, digit or underscore follows


# Rules 2 to 7; the last one makes the traditional style.
HOPS = (
    Hop(after=SHAPES),
    Hop(after="ae", over="iouy"),
    Hop(after="oy", over="iuy"),
    Hop(after="u", over="aeiou", unless="q"),
    Hop(after="i", over="aeiouy", unless="g"),
    Hop(after="ou", over="aeoy", unless="q", word_end=True),
)


def _plain(letters: list[str]) -> list[str]:
    """The letters in lower case, each on its own."""
    return [c.upper().lower() for c in letters]


def _behind_vowels(letters: list[str]) -> list[str]:
    """Rule 1: let every tone stand behind the vowels and shape marks that follow it."""
    moved, waiting = [], []
    for letter, plain in zip(letters, _plain(letters)):
        if waiting and not (plain in SHAPES or plain in tuple("aeiouy")):
            moved += waiting
            waiting = []
        if letter in TONES:
            waiting = [letter]
        else:
            moved.append(letter)
    return moved + waiting


def _hopped(letters: list[str], hop: Hop) -> list[str]:
    """Move each tone that the rule applies to; all conditions look at the text before the rule."""
    plain, moved, free = _plain(letters), letters[:], 0
    for at in [i for i, c in enumerate(letters) if c in TONES and i > 1]:
        follows = letters[at + 1] if at + 1 < len(letters) else ""
        if (
            at - 1 >= free
            and plain[at - 2] in tuple(hop.after)
            and (not hop.over or plain[at - 1] in tuple(hop.over))
            and not (hop.unless and at > 2 and plain[at - 3] == hop.unless)
            and not (hop.word_end and (follows.isalnum() or follows == "_"))
        ):
            moved[at - 1], moved[at] = letters[at], letters[at - 1]
            free = at + 1
    return moved


def standardize(text: str | None, modern: bool = False, decomposed: bool = False) -> str | None:
    """Move tone marks to the standard position in one string."""
    if not text:
        return text
    letters = _behind_vowels([*unicodedata.normalize("NFD", text)])
    for hop in HOPS[:-1] if modern else HOPS:
        letters = _hopped(letters, hop)
    return unicodedata.normalize("NFD" if decomposed else "NFC", "".join(letters))


@functools.lru_cache(maxsize=65536)
def _cached(text: str, modern: bool, decomposed: bool) -> str:
    if text.isascii():
        return text
    return standardize(text, modern, decomposed)


def _series_fn(modern: bool, decomposed: bool):
    def run(terms: pd.Series) -> pd.Series:
        return terms.map(lambda t: t if t is None or t != t else _cached(t, modern, decomposed))

    return run


_UDFS = {}


def standardize_tones(term: Column, modern: bool = False, decomposed: bool = False) -> Column:
    """Column function: standard tone placement (a vectorised pandas UDF)."""
    from pyspark.sql import SparkSession

    from impressa.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    key = (modern, decomposed)
    if key not in _UDFS:
        _UDFS[key] = F.pandas_udf(_series_fn(modern, decomposed), "string")
    return _UDFS[key](term)
