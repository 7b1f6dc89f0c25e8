"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables_folder) and works on all rows that the
stage before it kept. All but the last return the columns of ``documents``.
``run`` writes every stage as a table in the shared checkpoint folder and reads
it again, so a lost executor costs at most a part of one stage. Tables that no
later stage needs are deleted on the way.

Documents may have further columns of any name. They travel in one struct, so
none can clash with a column that a stage adds.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmesh.llm import bpe, contamination, language, lines, simhash
from floodmesh.session import intermediate_tables, remove_folder, scratch_path

KEY_COLUMNS = ("doc_id", "text")


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns as one struct."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in KEY_COLUMNS]
    return docs.select(*KEY_COLUMNS, F.struct(*others).alias("others"))


def _unpacked(packed: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns of the documents again; those named in ``changed`` with their new values."""
    value = lambda c: changed[c] if c in changed else F.col(c) if c in KEY_COLUMNS else F.col("others").getField(c)
    return packed.select(*[value(c).alias(c) for c in columns])


def _same_row(other_id: str, other_hash: str) -> Column:
    return F.col("doc_id").eqNullSafe(F.col(other_id)) & (F.xxhash64("text") == F.col(other_hash))


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id and text, where doc_id also holds a hash of the text to tell rows with one doc_id apart."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents go that have no letter, or whose language stays undetermined.

    The languages are learnt from the labelled documents among them. Without
    any label there is nothing to judge by, and every text with a letter stays.
    """
    model = language.train(docs.where(F.col("lang") != language.UNDETERMINED))
    if not model.languages:
        return _unpacked(language.with_letters(_packed(docs)), docs.columns)
    found = language.identify(_keyed(docs), model)
    rejected = found.where(F.col("lang_pred") == language.UNDETERMINED)
    rejected = rejected.select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.hash").alias("_hash"))
    return _unpacked(_packed(docs).join(rejected, _same_row("_id", "_hash"), "left_anti"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that an earlier document holds are cut out; a document left blank by that goes."""
    kept = lines.drop_lines(_packed(docs), lines.repeated_lines(docs)).where((F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"\S"))
    return _unpacked(kept, docs.columns, text=F.col("kept_text"), n_chars=F.length("kept_text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest doc_id stays."""
    found = simhash.near_duplicates(docs, shingle=3, max_distance=2)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["cluster"])
    first = first.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "cluster")
    return _unpacked(_packed(docs).join(first, _same_row("_id", "_hash")).dropDuplicates(["cluster"]), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents go that hold a ten-word passage of the benchmark, or a whole item of fewer words."""
    found = contamination.contaminated_words(_keyed(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = found.where("n_hit > 0").select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.hash").alias("_hash"))
    return _unpacked(_packed(docs).join(leaks, _same_row("_id", "_hash"), "left_anti"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and decoded text of each document."""
    coded = bpe.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with intermediate_tables(spark):
            stage(spark, docs, folder).write.parquet(path)
        if before:
            remove_folder(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
