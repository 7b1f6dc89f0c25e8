"""The corpus operators over the tables of a folder, each with its production parameters.

Every function takes (spark, tables_folder) and returns one row for each row of
its table. Texts are replaced by digests, so results of different runs or
engines can be compared without moving the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmesh.llm import bpe, contamination, exact, filter_audit, language, lines, neighbours, sharding, simhash, substrings, suffixes, urls
from floodmesh.session import write_round

SITE_RULES = [
    urls.site_rule("allow", "com"),
    urls.site_rule("block", "example.com", "/en/"),
    urls.site_rule("allow", "www.example.com", "/en/"),
    urls.site_rule("block", "net", "/es/"),
    urls.site_rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sha256(column: str | Column) -> Column:
    return F.sha2(column, 256)


def training_part(docs: DataFrame) -> DataFrame:
    """The two thirds of the labelled documents that language identification learns from."""
    return docs.where((F.crc32(F.col("doc_id").cast("string")) % 3 != 1) & F.col("lang").isNotNull())


def drop_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document before and after dropping passages of 20 words that also start earlier."""
    docs = table(spark, folder, "documents")
    kept = substrings.drop_passages(docs, substrings.repeated_passages(docs, 20))
    return kept.select("doc_id", "n_words", "n_removed", sha256("kept_text").alias("kept_sha256"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the training part. held_out marks the rest."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language.identify(docs, language.train(training_part(docs)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark, and the items they come from."""
    found = contamination.contaminated_words(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict on the URL of every page."""
    return urls.judge(table(spark, folder, "pages"), SITE_RULES)


def drop_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document before and after dropping strings of 50 bytes that an earlier document holds."""
    docs = table(spark, folder, "documents")
    kept = suffixes.drop_strings(docs, suffixes.repeated_strings(docs, 50))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", sha256("kept").alias("kept_sha256"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before and after dropping those that an earlier document holds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    kept = lines.drop_lines(docs, lines.repeated_lines(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", sha256("kept_text").alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most two differing bits."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", "fingerprint", "component_id")


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into 16 shards whose row counts are at most one apart."""
    text = F.col("text")
    rows = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
    )
    dealt = sharding.shuffle_into_shards(rows, 16)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encode_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and their decoding. TOKENIZER_DIR names the folder of the vocabulary."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.encode_and_decode(table(spark, folder, "documents"), file)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), sha256("ids").alias("ids_sha256"), sha256("decoded").alias("decoded_sha256")
    )


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document; the largest doc_id of a group stays.

    Rows that repeat this doc_id along with the text can't be told apart, so all of them are marked kept.
    """
    docs = table(spark, folder, "documents")
    groups = write_round(exact.duplicate_groups(docs), "exact-groups")
    rows = docs.select("doc_id", sha256(exact.normalised(F.col("text"))).alias("text_sha256"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language, in every order in which they can run."""
    return filter_audit.audit_text_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    found = neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
