"""Spelling variants against a comparison of all pairs; words are made up."""

from __future__ import annotations

import random
from collections import Counter

from tarmac.llm.spelling import count_words, group_spellings, near_words


def apart_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def vocabulary(letters: str, n: int) -> dict[str, int]:
    chooser, words = random.Random(n), {}
    while len(words) < n:
        word = "".join(chooser.choice(letters) for _ in range(chooser.choice([6, 6, 7, 8, 9, 30])))
        for _ in range(3):
            at = chooser.randrange(len(word))
            words[word] = chooser.choice([5, 6, 30, 200, 1000])
            word = word[:at] + chooser.choice(["", chooser.choice(letters), word[at] * 2]) + word[at + 1:]
            if len(word) < 6:
                break
    return words


def test_near_words_equal_all_pairs(spark):
    words = vocabulary("aé", 100) | vocabulary("abcdefg", 150)
    rows = spark.createDataFrame(list(words.items()), "word string, n bigint")
    want = set()
    for a in words:
        near = sorted((-words[b], b) for b in words if apart_by_one(a, b))
        if near:
            want.add((a, len(near), near[0][1], -near[0][0]))
    for size in (20_000, 70):  # one index for each side, and buckets cut into blocks
        assert set(map(tuple, near_words(rows, indexed_words=size).collect())) == want


def test_forms_lead_to_a_root(spark):
    counts = {"example": 200, "exemple": 30, "exempel": 9, "exemples": 6, "exempels": 4, "different": 5, "short": 50}
    text = " ".join(w for w, n in counts.items() for _ in range(n))
    rows = spark.createDataFrame([(text.upper(), 1), (None, 2), ("", 3), ("É×Éééé-x", 4)], "text string, n int")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(rows).collect()}
    assert found == {"example": (None, "example", 200, 1, None), "exemple": ("example", "example", 30, 2, 200),
                     "exemples": ("exemple", "example", 6, 1, 30), "exempel": (None, "exempel", 9, 0, None),
                     "different": (None, "different", 5, 0, None)}
    assert group_spellings(rows.limit(0)).collect() == []


def test_counts_of_whole_texts(spark):
    long = "z" * 300_000
    texts = ["One. Longer-longest longer", "LONGER ÉLONGER", f"{long} longer {long}", None]
    rows = spark.createDataFrame([(t,) for t in texts * 2], "text string")
    assert Counter({r.word: r.n for r in count_words(rows).collect()}) == {"longer": 8, "longest": 2, "Élonger": 2, long: 4}
