"""Spelling variants against comparing all pairs of words, on words that the tests make up."""

import random
from collections import Counter

import pytest

from floodmesh.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_pairs(counts):
    """{word: (form, root, n, n_near, form_n)}"""
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * n:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    return {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def made_up_words(n, seed, letters="abé"):
    """Words of few letters and of syllables, and some with a letter changed."""
    rng = random.Random(seed)
    syllables = ["".join(rng.choices("abcdéefÿ", k=rng.randint(2, 3))) for _ in range(25)]
    words = ["".join(rng.choices(letters, k=rng.randint(6, 8))) for _ in range(n // 3)]
    words += ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n // 3)]
    for w in rng.choices(words, k=n // 3):
        i = rng.randrange(len(w) + 1)
        words.append(rng.choice([w[:i] + w[i + 1 :], w[:i] + rng.choice("abé") + w[i:], w[:i] + "c" + w[i + 1 :]]))
    return {w: rng.choice([5, 6, 9, 30, 160, 900]) for w in words if len(w) >= 6}


def found(spark, counts):
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    got = spelling.variants(spark.createDataFrame(rows, "word string").repartition(3)).collect()
    result = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got}
    assert len(result) == len(got)
    return result


@pytest.mark.parametrize(("frequent", "longest"), [(32, 8), (1, 8), (1, 20), (10**9, 8)])
def test_all_words_one_letter_apart(spark, monkeypatch, frequent, longest):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    monkeypatch.setattr(spelling, "LONGEST", longest)
    counts = made_up_words(900, frequent + longest)
    want = all_pairs(counts)
    assert sum(v[0] is not None for v in want.values()) > 50 and sum(v[0] not in (None, v[1]) for v in want.values()) > 5
    assert found(spark, counts) == want


def test_words_of_texts_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "Über-ALLES, ab1cd\nÉcole x²", 0), (None, "Ab", 0), (3, None, 0), (4, "", 0), (5, "12 !", 0)], "doc_id long, text string, word int")
    rows = Counter((r.doc_id, r.word) for r in spelling.words(docs).collect())
    assert rows == Counter([(1, "Über"), (1, "alles"), (1, "ab"), (1, "cd"), (1, "École"), (1, "x"), (None, "ab")])
    few = spark.createDataFrame([(w,) for w in ["longword"] * 5 + ["longwort"] * 4 + ["short"] * 9 + [None] * 9], "word string")
    assert [tuple(r) for r in spelling.variants(few).collect()] == [("longword", None, "longword", 5, 0, None)]
    assert spelling.variants(few.limit(0)).count() == 0
