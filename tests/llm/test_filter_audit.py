"""The filter audit against a plain run of every order, on small texts that the tests make up."""

import random
import re
from itertools import permutations

from floodmesh.llm import filter_audit

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plain_audit(docs, labels):
    """{(part, order, step): counts}; docs: (doc_id, text, lang), labels: (doc_id, quality, toxic)."""
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    first = {}
    for i, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", i)
    fails = {}
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        found += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        fails[i] = found + "E" * (first[text] < i)
    result = {}
    for part in {lang or "" for _, _, lang in docs}:
        ids = [i for i, _, lang in docs if (lang or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in fails[i]}
                left -= gone
                shares[f] += len(gone)
                result[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in fails[i] for i in ids) - len(gone), sum(fails[i] == f for i in ids),
                    sum(marks.get(i, (0, 0))[0] for i in gone), sum(marks.get(i, (0, 0))[1] for i in gone), f,
                ]
        for (p, _, _), row in result.items():
            if p == part:
                row[-1] = shares[row[-1]]
    return result


def made_up_documents():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(900)]
    texts = [" ".join(rng.choices(words[: rng.choice([20, 900])], k=rng.choice([5, 99, 100, 130]))) for _ in range(50)]
    texts = [t.upper() if rng.random() < 0.3 else t + rng.choice(["", "", " $5", " a|b"]) for t in texts]
    texts += rng.choices(texts, k=25) + [None, "", " ", " AÀ", "x " * 5000]
    docs = [(i, t, rng.choice(["en", "de", None])) for i, t in enumerate(texts)]
    return docs, [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(docs), 2)]


def test_every_order_of_the_filters(spark):
    docs, labels = made_up_documents()
    rows = filter_audit.audit_text_filters(
        spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(5),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    ).collect()
    got = {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in rows}
    assert len(got) == len(rows) == 3 * 600
    assert got == plain_audit(docs, labels)


def test_edges_carry_every_order():
    for n in range(1, 6):
        edges = filter_audit.lattice_edges(n)
        assert len(edges) == n * 2 ** (n - 1)
        for f in range(n):
            assert sum(orders for _, g, orders in edges if g == f) == len(list(permutations(range(n))))


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, part string, n int, mask int"
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = [(1, "same", "en"), (1, "same", "en"), (None, "same", "en"), (None, None, None), (None, "", None)]
    found = filter_audit.audit_text_filters(spark.createDataFrame([(*r, "x", 1, 2) for r in rows], schema), labels).where("filter_order = 'EABCD' and step = 1")
    assert {(r.part, r.kept, r.removed, r.good_lost, r.toxic_lost) for r in found.collect()} == {("en", 1, 2, 1, 1), ("", 1, 1, 0, 0)}
    assert filter_audit.audit_text_filters(spark.createDataFrame([], schema), labels).count() == 0
