"""Every corpus operator against its plain version, on small texts that the tests make up."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from floodmesh.llm import bpe, contamination, exact, language, lines, queries, sharding, simhash, substrings, suffixes, urls
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "How many grey geese cross the wide river before the first snow falls in autumn?"


def made_up_texts():
    """(doc_id, text): prose of invented words with shared passages, copies and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, line = prose(60), prose(8)
    texts = [prose(rng.randint(1, 150)) for _ in range(60)]
    texts += [f"{prose(20)} {passage} {prose(20)}" for _ in range(8)]
    texts += [f"{prose(5)}\n  {line.upper()}\t\n{prose(5)}\n{line}" for _ in range(6)]
    texts += [texts[3], texts[3].upper(), texts[3] + " end", texts[70], texts[70]]
    texts += [f"{prose(9)} {ITEM.upper()} {prose(9)}", "four short words here", "so: FOUR short-words here!", f"{passage} {passage}"]
    texts += [None, "", " ", "\n\n", "a", "a" * 3000, "ab " * 900, "été ÉTÉ 中文 Σας \x00 🙂 " * 30, "\x85\xa0 x", "1234 5678", prose(4000)]
    ids = list(range(1, len(texts) + 1))
    rng.shuffle(ids)
    return list(zip(ids, texts, strict=True))


@pytest.fixture(scope="module")
def docs():
    return made_up_texts()


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in docs]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    items = [("q1", ITEM), ("q2", "four short words here"), ("q3", None), ("q4", "?!"), ("q5", ITEM)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(df, *columns):
    rows = df.collect()
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_repeated_windows(spark, folder, docs):
    want = plain.repeated_windows(docs)
    assert by_id(queries.drop_repeated_windows(spark, folder), "n_words", "n_removed", "kept_sha256") == want
    assert sum(v[1] > 0 for v in want.values()) > 8


def test_repeated_bytes(spark, folder, docs):
    want = plain.repeated_bytes(docs)
    assert by_id(queries.drop_repeated_bytes(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want
    assert sum(v[1] > 0 for v in want.values()) > 8


def test_repeated_bytes_of_rows_without_doc_id(spark):
    """The last two texts, made up for this test, have the same 32-bit hash."""
    passage = "a passage that an earlier document holds, with more than fifty bytes "
    own = "words of its own that stand nowhere else in this small table of texts 165592"
    docs = spark.createDataFrame([(1, passage), (None, passage + "3868"), (None, own)], "doc_id long, text string")
    assert docs.selectExpr("hash(text)").distinct().count() == 2
    kept = suffixes.drop_strings(docs, suffixes.repeated_strings(docs, 50)).collect()
    assert {bytes(r.kept).decode() for r in kept} == {passage, "3868", own}


def test_suffixes_come_in_order():
    rng = random.Random(3)
    for _ in range(300):
        letters = rng.choice([1, 2, 3, 6])
        text = [c for _ in range(rng.randint(1, 4)) for c in [*(rng.randint(1, letters) for _ in range(rng.randint(0, 14))), 0]]
        ends = iter(range(-100, 0))
        told_apart = [c or next(ends) for c in text]
        assert suffixes.sort_suffixes(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: told_apart[i:])


def test_contamination(spark, folder, docs):
    items = [("q1", ITEM), ("q2", "four short words here"), ("q5", ITEM)]
    want = plain.benchmark_hits(docs, items)
    got = by_id(queries.find_contamination(spark, folder), "n_words", "n_hit", "n_items", "items_sha256")
    assert got == want
    assert sum(v[1] > 0 for v in want.values()) == 3


def test_phrases_near_their_wording(spark):
    docs = spark.createDataFrame([(1, "red old barn door"), (2, "red very old barn door"), (3, "barn")], "doc_id long, text string")
    wanted = spark.createDataFrame([("red old barn",)], "phrase string")
    assert {r.doc_id for r in contamination.find_phrases(docs, wanted).collect()} == {1}
    near = {(r.doc_id, r.exact) for r in contamination.find_phrases(docs, wanted, slop=1).collect()}
    assert (1, True) in near and all(exact == (i == 1) for i, exact in near)


def test_repeated_lines(spark, folder, docs):
    want = plain.repeated_lines(docs)
    assert by_id(queries.drop_repeated_lines(spark, folder), "n_lines", "n_dropped", "kept_sha256") == want
    assert sum(v[1] > 0 for v in want.values()) >= 6


def test_near_duplicates(spark, folder, docs):
    assert by_id(queries.group_near_duplicates(spark, folder), "fingerprint", "component_id") == plain.near_groups(docs)


def test_exact_duplicates(spark, folder, docs):
    assert by_id(queries.group_exact_duplicates(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == plain.equal_texts(docs)


def test_token_ids_equal_the_tokenizers_library(spark, folder, docs):
    import tokenizers

    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    got = by_id(queries.encode_documents(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256")
    for i, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i] == (len(ids), digest, plain.sha(library.decode(ids, skip_special_tokens=False))), text


def test_shards_are_whole_and_even(spark, folder, docs):
    rows = queries.assign_shards(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in docs)
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    again = queries.assign_shards(spark, folder).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_matrix_fills_shards_exactly():
    matrix = sharding.communication_matrix([7, 0, 50, 3], 4, seed=1)
    assert matrix.sum(axis=1).tolist() == [7, 0, 50, 3]
    assert matrix.sum(axis=0).tolist() == [15, 15, 15, 15]


def test_draws_from_huge_populations_follow_the_exact_law():
    rng = np.random.default_rng(4)
    good, bad, n = 10**9, 15 * 10**9, 20
    drawn = np.bincount([sharding._hypergeometric(rng, good, bad, n) for _ in range(20_000)], minlength=n + 1) / 20_000
    exact_law = [math.comb(good, k) * math.comb(bad, n - k) / math.comb(good + bad, n) for k in range(n + 1)]
    assert np.abs(drawn - exact_law).max() < 0.015
    assert sharding._hypergeometric(rng, 2 * 10**9, 0, 7) == 7
    assert sharding._hypergeometric(rng, 10**9, 5, 10**9 + 5) == 10**9


def test_url_rules(spark):
    cases = [
        ("http://Example.COM/en/a?x=/fr/", "example.com", "/en/a", "example.com/en/", "block"),
        ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("https://a.example.com/de/", "a.example.com", "/de/", "com/", "allow"),
        ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://x.net/es/1", "x.net", "/es/1", "net/es/", "block"),
        ("http://x.net/ES/1", "x.net", "/ES/1", None, "allow"),
        ("http://x.net", "x.net", "", None, "allow"),
        ("x.net/es/1", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "b") for i, c in enumerate(cases)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in urls.judge(pages, queries.SITE_RULES).collect()}
    for i, (_, *want) in enumerate(cases):
        r = got[i]
        assert [r.host, r.path, r.rule, r.verdict] == want


def test_language_of_held_out_texts_and_spans(spark):
    english = "the cat and the dog went to the old house with their friends because it was raining there".split()
    spanish = "el perro y la gata fueron a la casa vieja con sus amigos porque estaba lloviendo mucho".split()
    rng = random.Random(1)
    make = lambda words, n=30: " ".join(rng.choices(words, k=n))
    learnt = spark.createDataFrame([(make(w), lang) for w, lang in ((english, "en"), (spanish, "es")) for _ in range(40)], "text string, lang string")
    model = language.train(learnt)
    texts = [make(english), make(spanish), None, "", "12 34 ½ ² Ⅷ", make(english, 20) + " " + make(spanish, 10)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(rows, model).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["en", "es", "und", "und", "und", "en"]
    assert [(s.lang, s.start, s.words) for s in got[5].spans] == [("en", 0, 20), ("es", 20, 10)]
    assert got[2].score == 0 and got[0].score == 1


def test_language_stage_keeps_every_text_with_letters(spark):
    words = {"en": "the house with their friends", "es": "perro gata fueron lloviendo mucho", "de": "zwischen schöne Häuser große Straße"}
    mixed = " ".join(" ".join([text] * 4) for text in words.values())
    labelled = [(i, " ".join([text] * 9), lang) for i, (lang, text) in enumerate(words.items())]
    rows = [*labelled, (3, mixed, None), (4, "12 34", "en"), (5, None, "en"), (6, "", None), (None, "house", None)]
    for label in (lambda lang: lang, lambda lang: None, lambda lang: "und"):
        docs = spark.createDataFrame([(i, text, label(lang)) for i, text, lang in rows], "doc_id long, text string, lang string")
        kept = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, None}
    scores = {r.doc_id: r.score for r in language.identify(docs, language.train(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))).collect()}
    assert scores[3] < 0.5


OPERATORS = {
    "windows": lambda d: substrings.drop_passages(d, substrings.repeated_passages(d)),
    "bytes": lambda d: suffixes.drop_strings(d, suffixes.repeated_strings(d)),
    "lines": lambda d: lines.drop_lines(d, lines.repeated_lines(d)),
    "near": lambda d: simhash.near_duplicates(d),
    "tokens": lambda d: bpe.encode_and_decode(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    "shards": lambda d: sharding.shuffle_into_shards(d, 3),
    "languages": lambda d: language.identify(d, language.train(d)),
    "contamination": lambda d: contamination.contaminated_words(d, d.select(d.doc_id.alias("item_id"), "text").where("doc_id = 1")),
}
ODD = "doc_id long, text string, lang string, text_hash string, doc int, span int, label string, shard int"


@pytest.mark.parametrize("name", OPERATORS)
def test_nulls_repeated_rows_clashing_names_and_empty_tables(spark, name):
    long = "one passage of many words that stands in several rows of this table and is repeated there again and again word for word"
    rows = [(i, t, lang, "x", 1, 2, "y", 9) for i, t, lang in [(1, long, "en"), (1, long, "en"), (1, "other text", None), (None, long, "en"), (None, None, None), (7, None, "es"), (8, "", "es")]]
    assert OPERATORS[name](spark.createDataFrame(rows, ODD)).count() == len(rows)
    assert OPERATORS[name](spark.createDataFrame([], ODD)).count() == 0


def test_exact_groups_of_odd_rows(spark):
    rows = [(1, "A", 5), (1, "a", 5), (None, "a", 5), (None, None, 5), (2, "", 5)]
    groups = {(r.keep_id, r.group_size) for r in exact.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, n long")).collect()}
    assert groups == {(1, 3), (2, 2)}
    assert exact.duplicate_groups(spark.createDataFrame([], "doc_id long, text string, n long")).count() == 0
