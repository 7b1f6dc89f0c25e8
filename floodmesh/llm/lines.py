"""Lines that repeat across documents, kept in their first document only.

Hashes of line keys are partitioned by range and sorted by document and
position, so the first document of each key streams past first. What comes out
is one compressed bitmap per document, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodmesh.llm.common import ascii_lower, heavy_values
from floodmesh.session import write_round

SPACE = " \t\n\x0b\x0c\r"
WORD_BITS = 63


def split_lines(text: Column) -> Column:
    """The lines of a text; null or empty: one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Bitmaps of the lines to drop: doc_id, text_hash, dropped (map from block to bits).

    Bit b of block k stands for line 63 k + b; blocks without a dropped line
    and documents that keep all lines are left out. A line's key is the line
    without white space at its ends and with A-Z in small letters. A key of at
    least ``min_chars`` characters that several documents hold loses all its
    lines but those in the smallest doc_id. Rows that share a doc_id count as
    one document, and so do all rows without one, which comes last.
    """
    line = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(split_lines(F.col("text"))).alias("position", "line"))
    key = ascii_lower(F.btrim("line", F.lit(SPACE)))
    hashes = write_round(
        line.withColumn("key", key)
        .where(F.length("key") >= min_chars)
        .select("doc_id", "text_hash", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "line-hashes",
    )
    heavy = heavy_values(hashes, "h1")
    is_heavy = F.col("h1").isin(heavy) if heavy else F.lit(False)
    ranged = hashes.where(~is_heavy).repartitionByRange("h1", "h2")
    first = F.first("doc_id").over(Window.partitionBy("h1", "h2").orderBy(F.col("doc_id").asc_nulls_last(), "position"))
    rows = ranged.withColumn("first_id", first)
    if heavy:  # a few keys that would fill a task each: their first document is a small aggregate
        firsts = hashes.where(is_heavy).groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"))
        rows = rows.unionByName(hashes.where(is_heavy).join(F.broadcast(firsts), ["h1", "h2"]))
    block = F.floor(F.col("position") / WORD_BITS).cast("int")
    bit = F.expr(f"shiftleft(1L, position % {WORD_BITS})")
    return (
        rows.where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("doc_id", "text_hash", block.alias("block"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))
    )


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with n_lines, n_dropped and kept_text by the bitmaps; other columns stay."""
    keyed = docs.drop("text_hash", "dropped", "n_lines", "n_dropped", "kept_text").withColumn("text_hash", F.xxhash64("text"))
    joined = keyed.join(bitmaps.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    n_dropped = F.expr("coalesce(aggregate(map_values(dropped), 0L, (n, bits) -> n + bit_count(bits)), 0L)")
    kept = F.expr(
        f"CASE WHEN dropped IS NULL THEN coalesce(text, '') ELSE array_join(filter(split(text, '\\n', -1), "
        f"(line, i) -> (coalesce(dropped[cast(floor(i / {WORD_BITS}) AS int)], 0L) & shiftleft(1L, i % {WORD_BITS})) = 0), '\\n') END"
    )
    return joined.select(*docs.drop("text_hash", "dropped", "n_lines", "n_dropped", "kept_text").columns, F.size(split_lines(F.col("text"))).cast("long").alias("n_lines"), n_dropped.alias("n_dropped"), kept.alias("kept_text"))
