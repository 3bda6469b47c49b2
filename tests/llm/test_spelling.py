"""Grouping of spelling variants against a comparison of all words, on small made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caregraph.llm import spelling


def one_edit(word, letters):
    """All texts one inserted, deleted or replaced letter away."""
    out = {word[:i] + word[i + 1:] for i in range(len(word))}
    for x in letters:
        out |= {word[:i] + x + word[i + 1:] for i in range(len(word))} | {word[:i] + x + word[i:] for i in range(len(word) + 1)}
    return out - {word}


def plain_groups(texts, least_length, least):
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    count = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= least_length)
    count = {w: n for w, n in count.items() if n >= least}
    letters, out, form = set("".join(count)), {}, {}
    near = {w: one_edit(w, letters) & set(count) for w in count}
    for w, n in count.items():
        best = min(near[w], key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= 2 * n else None
    for w, n in count.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), count.get(form[w]))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    stems = ["banana", "banane", "bananas", "Straße", "übermut", "abcde", "abced", "eeeee", "hello", "hallo", "hullo", "naïve", "ab"]
    made = [rng.choice(stems[:rng.randint(1, len(stems))]) for _ in range(3000)]
    made = [w if rng.random() < 0.6 else w.replace(rng.choice(w), rng.choice(["", "x", "é", "E"]), 1) for w in made]
    return [None, "", "1 2 - ×÷×÷×", *(" ".join(made[i:i + 100]) for i in range(0, len(made), 100)), "chain " * 40 + "chai1 " + "chaix " * 20 + "chxix " * 9 + "cxxix " * 4]


@pytest.mark.parametrize("most", [1, 10, 50_000])
def test_groups_equal_comparison_of_all_words(spark, texts, most, monkeypatch):
    near_words = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda words: near_words(words, most))
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumns({"word": F.lit("clash"), "n": F.lit(1)})
    rows = spelling.group_variants(docs).collect()
    want = plain_groups(texts, 5, 3)
    assert {r.word: tuple(r[1:]) for r in rows} == want and len(rows) == len(want)
    assert want["cxxix"][1] == "chain" and want["cxxix"][0] == "chxix"
    if most == 1:
        assert spelling.group_variants(docs.limit(0)).count() == 0


def test_one_edit():
    rng = random.Random(1)
    words = ["".join(rng.choice("ab") for _ in range(rng.randint(0, 6))) for _ in range(300)]
    assert all(spelling.one_edit_apart(a, b) == (b in one_edit(a, "ab")) for a in words for b in words)
