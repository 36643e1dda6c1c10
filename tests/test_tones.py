"""Tone placement vectors worked out by hand from the rules."""

from __future__ import annotations

import unicodedata

import pytest

from impressa.functions.tones import standardize

# (input, traditional, modern)
VECTORS = [
    ("hoà", "hòa", "hoà"),
    ("hòa", "hòa", "hoà"),
    ("thuỷ", "thủy", "thuỷ"),
    ("thủy", "thủy", "thuỷ"),
    ("khoẻ", "khỏe", "khoẻ"),
    ("HOÀ", "HÒA", "HOÀ"),
    ("hòan", "hoàn", "hoàn"),
    ("hoàđ", "hoàđ", "hoàđ"),
    ("qúy", "quý", "quý"),
    ("qủa", "quả", "quả"),
    ("gìa", "già", "già"),
    ("cưả", "cửa", "cửa"),
    ("ngừơi", "người", "người"),
    ("tíêng", "tiếng", "tiếng"),
    ("việt", "việt", "việt"),
    ("haì", "hài", "hài"),
    ("noí", "nói", "nói"),
    ("khuỷu", "khuỷu", "khuỷu"),
    ("muà", "mùa", "mùa"),
    ("miá", "mía", "mía"),
    ("phở bò", "phở bò", "phở bò"),
    ("país", "páis", "páis"),
]


@pytest.mark.parametrize("raw,traditional,modern", VECTORS)
def test_vectors(raw, traditional, modern):
    for form in ("NFC", "NFD"):
        text = unicodedata.normalize(form, raw)
        assert standardize(text) == unicodedata.normalize("NFC", traditional)
        assert standardize(text, modern=True) == unicodedata.normalize("NFC", modern)
        assert standardize(text, decomposed=True) == unicodedata.normalize("NFD", traditional)


def test_passthrough():
    assert standardize(None) is None
    assert standardize("") == ""
    assert standardize("  sot  ") == "  sot  "


def test_column_function(spark):
    from impressa.functions.tones import standardize_tones

    df = spark.createDataFrame([("hoà",), (None,), ("",), ("muà",)], "t string")
    got = [r[0] for r in df.select(standardize_tones("t")).collect()]
    assert got == ["hòa", None, "", "mùa"]
