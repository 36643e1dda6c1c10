"""Fill-in-the-middle samples, repeated lines and source divergence against plain versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from impressa.llm import fill_in_middle, line_dedup, source_divergence
from impressa.session import ship_package

BIG = 1 << 60


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    ship_package(spark)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_sample(doc_id: int | None, text: str | None) -> tuple:
    """One document's sample by its definition."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, sha(text), sha(text), text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    spm = h4 % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), sha(output), sha(text), output


def test_samples_equal_their_definition(spark):
    pick = random.Random(5)
    texts = ["", None, "a", " ", "don't <P> stop", "<S", "<", ">", "P><", "häuser & Gärten\n", "日本語 text", "x" * 300_000, "ab, 😀 " * 60_000]
    texts += ["".join(pick.choices("ab <>PSMé1\n", k=pick.randint(1, 30))) for _ in range(300)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(BIG + 1, "one two", 1), (BIG + 3, "one two", 1), (None, "one two", 1)]
    rows += [(7, ">", 1)] * 2
    found = fill_in_middle.transform(spark.createDataFrame(rows, "doc_id long, text string, output int").repartition(3))
    assert Counter(map(tuple, found.collect())) == Counter(plain_sample(*row[:2]) for row in rows)
    assert {r[2] for r in found.select("*").take(300)} == {"plain", "psm", "spm"}


def test_samples_of_an_empty_table(spark):
    assert fill_in_middle.transform(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def plain_lines(rows: list[tuple], least: int, shortest: int) -> Counter:
    """Documents without repeated lines, by holding every line against all others."""
    white = " \t\n\x0b\x0c\r"
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(white))
    rank = lambda doc_id: -1 if doc_id is None else doc_id
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(rank(doc_id))
    found = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stays = lambda k: len(k) < shortest or len(holders[k]) < least or rank(doc_id) == max(holders[k])
        kept = [line for line in lines if stays(key(line))]
        found[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return found


@pytest.mark.parametrize("batches", [1, 6])
def test_repeated_lines_go(spark, batches):
    pick = random.Random(6)
    lines = [f"{'ÄäBb cC'[i % 7]}{'x' * (i % 9)} Zeile {i}" for i in range(25)]
    odd = ["", " ", "\t{}\x0b", "{}\r", " {}"]
    make = lambda: "\n".join(pick.choice(odd + ["{}"] * 9).format(pick.choice([str.upper, str])(pick.choice(lines))) for _ in range(pick.randint(0, 9)))
    rows = [(pick.choice([i, i, BIG + i]), make()) for i in range(80)]
    rows += [(None, make()), (None, make()), (500, None), (501, ""), (502, "\n"), (503, f"{lines[3]}\n" * 3000), rows[0], (rows[1][0], make())]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, gone string").repartition(3)
    found = line_dedup.drop_repeated(docs, least=3, shortest=8, batches=batches)
    assert Counter(map(tuple, found.collect())) == plain_lines(rows, 3, 8)


def test_line_runs_leave_no_tables_and_take_empty_input(spark):
    assert line_dedup.drop_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def plain_audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """Distances and overused terms, term by term."""
    documents, counts, everywhere = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    kept = {lang: [t for t, n in found.items() if n >= least] for lang, found in documents.items()}
    for (lang, _), found in counts.items():
        everywhere[lang].update(found)

    def shares(found: Counter, terms: list[str]) -> dict[str, int]:
        total = sum(found[t] for t in terms)
        return {t: 1 + 10**9 * (found[t] + 5) // (total + 5 * len(terms)) for t in terms}

    result = set()
    p = {group: shares(found, kept[group[0]]) for group, found in counts.items()}
    for (lang, source), own in p.items():
        q = shares(everywhere[lang], kept[lang])
        apart = [(-sum(abs(own[t] - other[t]) for t in own), s.encode(), s) for (l, s), other in p.items() if l == lang and s != source]
        over = [(q[t] - own[t], t.encode(), t) for t in own if counts[lang, source][t] and own[t] > q[t]]
        for part, found in (("pair", sorted(apart)), ("term", sorted(over)[:top])):
            result |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return result


@pytest.mark.parametrize("part_sources", [64, 3])
def test_divergence_equals_a_plain_version(spark, monkeypatch, part_sources):
    monkeypatch.setattr(source_divergence, "_PART_SOURCES", part_sources)
    pick = random.Random(7)
    words = [a + b for a in ("un", "Mar", "été", "Łó", "語", "z") for b in map(str.upper, "abcdefghijklmnopqrstuvwxyz")]
    weights = [1 / (i + 1) for i in range(len(words))]
    say = lambda: pick.choice([" ", "-", "7", "\x00", "\n"]).join(pick.choices(words, weights, k=pick.randint(0, 40)))
    rows = [(pick.choice(["aa", "aa", "bb", None, ""]), pick.choice(["web", "web", "Éc", "news", "a'b", None, "shop", "x"]), say()) for _ in range(500)]
    rows += [("cc", "one", "rare"), ("cc", "two", None), ("cc", "two", "rare"), ("dd", "alone", "7")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, rank int").repartition(3)
    found = source_divergence.audit(docs, least=4, top=5).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_audit(rows, 4, 5)


def test_divergence_of_an_empty_table(spark):
    assert source_divergence.audit(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
