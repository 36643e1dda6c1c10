"""Language, toxicity, secrets, similar texts and benchmark leaks on small rows.

All texts, labels and credentials are made up for these tests.
"""

from __future__ import annotations

import random
import re

import pytest

from impressa.llm import decontamination, language_id, secret_scan, similar_texts, toxicity
from impressa.session import ship_package

WORDS = {"aa": "sol mar luz pan rio flor casa", "bb": "krug wald berg zeit hund schnee"}


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    ship_package(spark)


def sentences(lang: str, n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choices(WORDS[lang].split(), k=12)) for _ in range(n)]


def test_language_of_held_out_and_odd_texts(spark):
    rows = [(t, lang) for lang in WORDS for t in sentences(lang, 30, 1)] + [(None, "aa"), ("sol", None)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(t, lang) for lang in WORDS for t in sentences(lang, 5, 2)] + [(None, "und"), ("", "und"), ("12 !?", "und"), ("sol " * 400_000, "aa")]
    found = language_id.identify(spark.createDataFrame(asked, "text string, score string"), model).collect()
    assert [r.lang_pred for r in found] == [lang for _, lang in asked]
    assert all(0 <= r.score <= 1 for r in found)


def test_language_without_training_rows_is_undetermined(spark):
    none = spark.createDataFrame([], "text string, lang string")
    model = language_id.train(none)
    assert model.predict(["sol", None])[0] == ["und", "und"]
    assert language_id.identify(none, model).count() == 0


def test_toxic_words_are_learned_and_inflected_forms_too(spark):
    pick = random.Random(3)
    vocabulary = [a + b for a in WORDS["aa"].split() for b in ("", *WORDS["aa"].split(), *WORDS["bb"].split())]
    say = lambda: " ".join(pick.choices(vocabulary, k=25))
    clean = [(say(), "aa", 0) for _ in range(200)]
    toxic = [(f"{say()} {pick.choice(['grobian', 'grobiane', 'lumpkerl'])} {say()}", "aa", 1) for _ in range(80)]
    rows = spark.createDataFrame(clean + toxic + [(None, "aa", 0), ("sol", "aa", None)], "text string, lang string, toxic int")
    model = toxicity.train(rows, language_id.train(rows))
    asked = ["sol mar grobianen luz", "pan rio flor casa", "", None]
    found = toxicity.classify(spark.createDataFrame([(t,) for t in asked], "text string"), model).collect()
    assert [r.predicted for r in found] == [1, 0, 0, 0]


def plain_secrets(text: str) -> list[tuple[str, int, int]]:
    """The base kinds by their expressions alone."""
    kinds = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, lambda m: len(m[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", 0, lambda m: len(m[0]) >= 32),
    }
    found = [(k, *m.span()) for k, (p, flags, good) in kinds.items() for m in re.finditer(p, text, flags) if good(m)]
    return sorted(found, key=lambda x: (x[1], [*kinds].index(x[0])))


def test_secrets_equal_those_of_the_plain_expressions():
    pick = random.Random(6)
    bits = ["password", "Token", "api_key", "APIKEY", "secret", "=", ": ", '"', "AKIA", "AKIAABCDEFGHIJKL", "deadbeef" * 4, "abcd", "É", "ſecret", "0f", " ", "x9_", "\n", "İ", "𝒳"]
    for _ in range(3000):
        text = "".join(pick.choices(bits, k=pick.randint(0, 14)))
        assert [s for s in secret_scan.find_secrets(text) if s[0] != "checked"] == plain_secrets(text), text


def test_checked_tokens_need_their_checksum(spark):
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    good, bad = f"ghp_{body}{secret_scan.checksum62(body)}", f"ghp_{body}000000"
    assert secret_scan.find_secrets(f"x {good} {bad}") == [("checked", 2, 42)]
    docs = spark.createDataFrame([(1, f"see {good}."), (2, None), (3, "")], "secrets int, text string")
    assert [r.text for r in secret_scan.redact(docs).collect()] == ["see [secret].", None, ""]
    assert [len(r.secrets) for r in secret_scan.scan(docs).collect()] == [1, 0, 0]


def plain_components(rows: list[tuple[int, str | None]], words: int, percent: int) -> list[tuple[int, int, int]]:
    sets = {}
    for i, text in rows:
        found = (text or "").split()
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i, _ in rows}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return [(i, len(sets[i]), group[i]) for i, _ in rows]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (2, 60)])
def test_similar_texts_equal_comparing_all_pairs(spark, words, percent):
    pick = random.Random(words)
    vocabulary = [f"w{i}" for i in range(60)]
    rows: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, "w1 w2"), (903, "w1 w2"), (904, "w1")]
    for family in range(12):
        base = pick.choices(vocabulary, k=pick.randint(5, 90))
        for _ in range(pick.randint(1, 9)):
            text = base[:]
            for _ in range(pick.randint(0, 3)):
                text[pick.randrange(len(text))] = pick.choice(vocabulary)
            rows.append((len(rows) * 7 % 500 + family * 500 + 1000, " ".join(text)))
            base = text if family % 3 == 0 else base  # chains of small changes
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_texts.link_similar(docs, words, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(plain_components(rows, words, percent))


def test_no_texts_give_no_rows(spark):
    assert similar_texts.link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_leaks_verbatim_reworded_and_clean(spark):
    pick = random.Random(9)
    word = lambda: "".join(pick.choices("bdfgklmnprstvz", k=1) + pick.choices("aeiou", k=1)) * 2 + str(pick.randrange(99))
    items = [[word() for _ in range(pick.randint(12, 70))] for _ in range(12)]
    fill = lambda n: [word() for _ in range(n)]
    docs, expected = [], set()
    for k, item in enumerate(items):
        docs.append((k, " ".join(fill(50) + item + fill(90)).upper().replace(" ", ", ")))
        reworded = [w if i % 4 else word() for i, w in enumerate(item)]
        docs.append((100 + k, " ".join(fill(33) + reworded + fill(10))))
        docs.append((200 + k, " ".join(fill(140))))
        expected.add((k, k))
    answers = [(k, " ".join(item), " ".join(item[1:3])) for k, item in enumerate(items)] + [(99, "too short", None), (98, None, None)]
    benchmark = spark.createDataFrame(answers, "item_id int, text string, answer string")
    table = spark.createDataFrame([*docs, (300, None), (301, "")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, benchmark).collect()}
    assert found == expected | {(100 + k, k) for k in range(12)}
    assert decontamination.find_leaks(table, benchmark.where("item_id > 97")).count() == 0


def test_leaks_that_many_documents_hold_and_leaks_of_frequent_words(spark):
    pick = random.Random(4)
    vocabulary = [a + b for a in WORDS["aa"].split() for b in WORDS["bb"].split()]
    fill = lambda n: pick.choices(vocabulary, k=n)
    shared = [f"{a}{k}" for k, a in enumerate(fill(30))]
    reworded = [w if k % 4 else "other" for k, w in enumerate(shared)]
    frequent, short = fill(40), fill(6)
    docs = [(k, fill(150) + (shared if k % 3 == 0 else []) + fill(150)) for k in range(120)]
    docs += [(200, fill(77) + frequent + fill(50)), (201, fill(100) + short + fill(90)), (202, short), (203, fill(70) + reworded + fill(70))]
    table = spark.createDataFrame([(k, " ".join(words)) for k, words in docs], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate([shared, frequent, short])], "item_id int, text string")
    answers = spark.createDataFrame([(0, " ".join(shared[1:4]))], "item_id int, answer string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, benchmark.join(answers, "item_id", "left")).collect()}
    assert {(k, 0) for k in range(0, 120, 3)} | {(200, 1), (201, 2), (202, 2), (203, 0)} <= found
    assert not {k for k, item in found if item == 0 and k % 3 and k != 203}


def test_common_subsequence_equals_the_usual_table():
    pick = random.Random(1)
    for _ in range(300):
        a, b = (pick.choices("abcd", k=pick.randint(1, 40)) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            above, row = row, [0]
            for j, y in enumerate(b):
                row.append(above[j] + 1 if x == y else max(row[-1], above[j + 1]))
        assert decontamination.common_in_order(a, b) == row[-1]


def test_short_and_unspaced_items_are_found_as_they_stand(spark):
    items = [(1, "red barn"), (2, "Zeppelin"), (3, "今日はとても良い天気です"), (4, "?!")]
    docs = [(1, "We saw a Red Barn there."), (2, "a red old barn, zeppelins"), (3, "the zeppelin, the zeppelin"), (4, "彼は「今日はとても良い天気です」と言った"), (5, "今日は寒い")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 2), (4, 3)}
