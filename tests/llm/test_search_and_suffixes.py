"""Byte repeats, spelling groups and ranked search against plain Python versions.

All texts are invented for these tests.
"""

import math
import random
import re
from collections import Counter

import pytest

from tillroll.llm import byte_repeats, lexical_search, spellings

COLUMNS = "doc_id long, text string, row_key string, doc string, n string, start string"


def _texts():
    pick = random.Random(11)
    vocabulary = ["".join(pick.choices("abcdeéß", k=pick.randint(2, 8))) for _ in range(150)]
    base = [" ".join(pick.choices(vocabulary, k=n)) for n in (40, 120, 900)]
    return [None, "", " \n", "short", *base, base[0], base[1][30:420] + base[2][-300:], "ab " * 200,
            "x" * 400, base[2][:700] + "Z" + base[2][701:], base[0][5:180] + "tail", "Ab " * 90]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "a", "b", "c", None) for i, t in enumerate(_texts())],
                                 COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def _without_later(texts, length):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(data[i:i + length])
        runs = sum(g and not before for before, g in zip([False, *gone], gone))
        out.append((len(data), sum(gone), runs, bytes(x for x, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("length", [100, 40])
@pytest.mark.parametrize("crowd", [2_000, 0])
def test_later_byte_repeats(docs, monkeypatch, length, crowd):
    monkeypatch.setattr(byte_repeats, "ANCHOR_PIECES", crowd)
    found = {r.doc_id: tuple(r)[1:] for r in byte_repeats.remove_later_repeats(docs, length).collect()}
    assert [found[i] for i in range(len(found))] == _without_later(_texts(), length)


def test_equal_rows_do_not_repeat_each_other(spark, none):
    text = " ".join(str(i) for i in range(90))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    found = byte_repeats.remove_later_repeats(rows).collect()
    assert {(r.doc_id, r.n_removed) for r in found} == {(1, len(text)), (None, 0), (2, len(text))}
    found = byte_repeats.remove_later_repeats(rows.where("doc_id = 1")).collect()
    assert [r.n_removed for r in found] == [0, 0]
    assert byte_repeats.remove_later_repeats(none).count() == 0


def test_maximal_repeats_list_all_occurrences():
    import numpy as np
    data = np.frombuffer(b"xabcdy\xffzabcdw\xffabc\xff", np.uint8)
    end = np.repeat([6, 13, 17], [7, 7, 4])
    length, begin, count, places = byte_repeats.maximal_repeats(data, end, 3)
    found = {(n, tuple(sorted(places[b:b + c].tolist()))) for n, b, c in zip(length, begin, count)}
    assert found == {(4, (1, 8)), (3, (1, 8, 14))}


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1:] if len(a) < len(b) else a[at + 1:] == b[at + 1:])


def test_spelling_groups(spark):
    pick = random.Random(5)
    words = {"".join(pick.choices("abéc", k=pick.randint(6, 8))): pick.randint(1, 400) for _ in range(1500)}
    words |= {"a" * 300: 5, "a" * 299: 30, "a" * 150 + "b" + "a" * 149: 4}
    found = spellings.spelling_groups(spark.createDataFrame(list(words.items()), "word string, n long"))
    found = {r.word: tuple(r)[1:] for r in found.collect()}
    words = {w: n for w, n in words.items() if n >= 5}
    near = {w: [x for x in words if abs(len(x) - len(w)) < 2 and _near(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=w) for w in words}
    form = {w: b if words[b] >= 5 * words[w] else None for w, b in best.items()}
    assert set(found) == set(words)
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        assert found[w] == (form[w], root, n, len(near[w]), words.get(form[w]))


def test_word_counts(spark, docs, none):
    rows = [(1, "Straße STRASSE straße×x, Ωstraße 1straße"), (1, "Straße"), (None, None), (2, "")]
    found = spellings.word_counts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {("straße", 4), ("strasse", 1), ("straße×x", 1)}
    expected = Counter(w for t in _texts() for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").lower())
                       if len(w) >= 6)
    assert {r.word: r.n for r in spellings.word_counts(docs).collect()} == expected
    assert spellings.spelling_groups(spellings.word_counts(none)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, k):
    counts = [(d, Counter(_terms(t))) for d, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, terms in items.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in terms}
        scores = [(-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * n // total)))
                        for t in terms if t in c), d) for d, c in counts]
        out += [(item, i, d, -s) for i, (s, d) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf", [64, 1])
def test_ranked_search(spark, docs, monkeypatch, leaf):
    monkeypatch.setattr(lexical_search, "LEAF_DOCS", leaf)
    texts = [*enumerate(_texts()), (50, _texts()[4]), (51, _texts()[4])]
    rows = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    queries = [("a", _texts()[4][:60]), ("b", _texts()[5][:90]), ("b", "ab"), ("none", None), ("other", "qqq")]
    items = {i: {t for j, q in queries if i == j for t in _terms(q)} for i, _ in queries}
    found = lexical_search.best_documents(rows, spark.createDataFrame(queries, "item_id string, text string"), 5)
    assert sorted(map(tuple, found.collect())) == _ranked(texts, items, 5)


def test_search_in_blocks_and_without_rows(spark, docs, none, monkeypatch):
    items = spark.createDataFrame([(1, "ab x"), (2, "short")], "item_id long, text string")
    whole = sorted(lexical_search.best_documents(docs, items).collect())
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK_BYTES", 4)
    assert sorted(lexical_search.best_documents(docs, items).collect()) == whole != []
    assert lexical_search.best_documents(none, items).count() == 0
    assert lexical_search.best_documents(docs, items.where("item_id > 2")).count() == 0
