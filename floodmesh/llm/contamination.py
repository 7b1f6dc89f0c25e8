"""Benchmark passages in training documents, by a positional inverted index.

The index stores where each searched term stands in each document. A phrase is
looked up by its rarest term; the positions of its next rarest term, both
shifted to where the phrase would start, are intersected with them, and what is
left is compared with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmesh.llm.common import ascii_lower
from floodmesh.session import write_round


def words(text: Column) -> Column:
    """Runs of a-z, 0-9 and characters beyond ASCII, with A-Z in small letters; null has none."""
    split = F.split(ascii_lower(F.coalesce(text.cast("string"), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(split, lambda w: w != "")


def phrases(benchmark: DataFrame, n: int) -> DataFrame:
    """item_id, phrase: every run of ``n`` words of an item, or all its words if they are fewer."""
    w = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    cut = F.expr(f"transform(sequence(1, greatest(size(w) - {n - 1}, 1)), i -> array_join(slice(w, i, {n}), ' '))")
    return w.select("item_id", F.explode(cut).alias("phrase")).distinct()


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """term, doc_id, text_hash, position of every occurrence of the terms, in all documents."""
    tokens = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(words(F.col("text"))).alias("position", "term"))
    return tokens.join(terms.select("term"), "term", "left_semi")


def find_phrases(docs: DataFrame, wanted: DataFrame, slop: int = 0) -> DataFrame:
    """Where the ``phrase`` column of ``wanted`` (distinct, words joined by a space) occurs.

    Result: doc_id, text_hash, phrase, start (word number), n (words), exact.
    With ``slop`` above 0, places where the two rarest terms stand up to so
    many words nearer or farther than in the phrase are returned too, with
    ``exact`` false. Documents are told apart by doc_id and content.
    """
    term = F.posexplode(F.split("phrase", " ")).alias("offset", "term")
    parts = write_round(wanted.select("phrase", term), "phrase-terms")
    vocabulary = write_round(parts.select("term").distinct(), "terms")
    tokens = docs.select(F.explode(words(F.col("text"))).alias("term"))
    frequency = write_round(tokens.join(vocabulary, "term", "left_semi").groupBy("term").agg(F.count("*").alias("n")), "term-counts")
    ranked = (
        parts.join(frequency, "term", "left")
        .groupBy("phrase")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "offset"))).alias("t"))
        .where("t[0].n > 0")
    )
    second = F.expr("coalesce(get(t, 1), t[0])")
    anchors = write_round(ranked.select("phrase", F.size("t").alias("n"), F.col("t")[0].alias("a"), second.alias("b")), "anchors")
    terms = write_round(anchors.select(F.explode(F.array("a.term", "b.term")).alias("term")).distinct(), "anchor-terms")
    index = write_round(postings(docs, terms), "postings")

    def starts(anchor: str) -> DataFrame:
        at = anchors.select("phrase", "n", F.col(f"{anchor}.term").alias("term"), F.col(f"{anchor}.offset").alias("offset"))
        return index.join(at, "term").select("doc_id", "text_hash", "phrase", "n", (F.col("position") - F.col("offset")).alias("start"))

    a, b = starts("a").where("start >= 0" if not slop else "true").alias("a"), starts("b").alias("b")
    near = F.col("a.start") == F.col("b.start") if not slop else F.abs(F.col("a.start") - F.col("b.start")) <= slop
    both = a.join(b, F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_hash") == F.col("b.text_hash")) & (F.col("a.phrase") == F.col("b.phrase")) & near, "left_semi")
    places = both.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("phrase", "n", "start")).alias("places"))
    places = places.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    text = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").dropDuplicates(["doc_id", "text_hash"])
    found = text.join(places, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
    checked = found.withColumn("w", words(F.col("text"))).select(
        "doc_id",
        "text_hash",
        F.explode(F.expr("transform(places, p -> struct(p.phrase AS phrase, p.start AS start, p.n AS n, p.start >= 0 AND array_join(slice(w, greatest(p.start, 0) + 1, p.n), ' ') = p.phrase AS exact))")).alias("p"),
    )
    checked = checked.select("doc_id", "text_hash", "p.*")
    return checked if slop else checked.where("exact")


def contaminated_words(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """How much of each document lies in passages of ``n`` words of a benchmark.

    Result, one row for each row of ``docs``: doc_id, n_words, n_hit (words
    inside an occurrence), items (sorted item_ids as strings). An item of fewer
    words, but not none, is looked for as a whole. Null texts have no words; an
    item without item_id marks words but isn't listed.
    """
    windows = write_round(phrases(benchmark, n), "phrases")
    hits = write_round(find_phrases(docs, windows.select("phrase").distinct()), "phrase-hits")
    ends = "aggregate(array_sort(collect_set(struct(start, n))), struct(0 AS hit, 0 AS upto), (s, p) -> struct(s.hit + greatest(p.start + p.n - greatest(p.start, s.upto), 0) AS hit, greatest(s.upto, p.start + p.n) AS upto)).hit"
    covered = hits.groupBy("doc_id", "text_hash").agg(F.expr(ends).cast("long").alias("n_hit"))
    named = (
        hits.select("doc_id", "text_hash", "phrase").distinct().join(windows, "phrase")
        .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    pair = lambda d, a: d.withColumnsRenamed({"doc_id": f"_{a}", "text_hash": f"_{a}h"})
    on = lambda a: F.col("doc_id").eqNullSafe(F.col(f"_{a}")) & (F.col("text_hash") == F.col(f"_{a}h"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return (
        rows.join(pair(covered, "c"), on("c"), "left")
        .join(pair(named, "i"), on("i"), "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )
