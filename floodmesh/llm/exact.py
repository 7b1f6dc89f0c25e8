"""Exact duplicates by progressive refinement.

Texts are grouped by length, then by a hash of their beginning, and only texts
still in a group with others have their whole content hashed and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmesh.llm.common import ascii_lower
from floodmesh.session import write_round

PREFIX = 200


def normalised(text: Column) -> Column:
    """The content that is compared: A-Z in small letters, null as empty."""
    return ascii_lower(F.coalesce(text.cast("string"), F.lit("")))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Texts that more than one row has: text_sha256, keep_id (largest doc_id), group_size.

    Texts are equal if they are identical after lower-casing A-Z; null counts
    as empty. A row without doc_id counts, but is kept only if none has one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).alias("n_bytes"), F.xxhash64(ascii_lower(F.substring(text, 1, PREFIX))).alias("start"))
    sizes = write_round(rows.groupBy("n_bytes", "start").agg(F.count("*").alias("n")), "exact-sizes")
    shared_length = sizes.groupBy("n_bytes").agg(F.sum("n").alias("rows_of_length")).where("rows_of_length > 1")
    survivors = sizes.where("n > 1").join(shared_length, "n_bytes", "left_semi").select("n_bytes", "start")
    left = rows.join(survivors, ["n_bytes", "start"], "left_semi")
    return (
        left.select("doc_id", F.sha2(ascii_lower(F.col("text")), 256).alias("text_sha256"))
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
