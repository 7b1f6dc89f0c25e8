"""What each filter of a chain removes, for every order in which the filters can run.

A document is characterised by the set of filters it fails. Once a set S of
filters has run, exactly the documents that fail none of them are left, however
S was ordered. So all orders are paths through the lattice of filter sets, and
what the next filter f removes depends only on the edge from S to S + f: 80
edges describe the 120 orders of five filters.

The paths are counted forwards from the empty set and backwards from the full
one. Their product is the number of orders that use an edge; it weighs the
edge's removals for the Shapley share of a filter. The steps of a single order
are read from the same edges.
"""

from __future__ import annotations

import string
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmesh.llm.common import sum_where

MAX_FILTERS = 7


def lattice_edges(n_filters: int) -> list[tuple[int, int, int]]:
    """(set of filters that ran, next filter, number of orders that pass this edge), sets as bit masks."""
    full = (1 << n_filters) - 1
    members = [[f for f in range(n_filters) if state >> f & 1] for state in range(full + 1)]
    reaching, leaving = [1] * (full + 1), [1] * (full + 1)
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ 1 << f] for f in members[state])
        rest = full ^ state
        leaving[rest] = sum(leaving[rest | 1 << f] for f in members[state])
    return [
        (state, f, reaching[state] * leaving[state | 1 << f])
        for state in range(full + 1)
        for f in range(n_filters)
        if not state >> f & 1
    ]


def failure_mask(failures: list[Column]) -> Column:
    """The failed filters as bits; a condition that is null counts as passed."""
    return sum((F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(failures)), F.lit(0))


def failure_counts(rows: DataFrame, part: str, failures: list[Column], tallies: dict[str, Column], weight: str | None = None) -> DataFrame:
    """Documents per part and set of failed filters (``failed``, a bit mask): n, and those that each tally marks.

    A row stands for as many documents as its ``weight`` says, or for one. A
    condition that is null counts as passed.
    """
    return rows.groupBy(F.col(part).alias("part"), failure_mask(failures).alias("failed")).agg(
        sum_where(F.lit(True), weight).alias("n"), *[sum_where(c, weight).alias(name) for name, c in tallies.items()]
    )


def audit(counts: DataFrame, names: list[str], tallies: list[str]) -> DataFrame:
    """One row per part, order of the filters and step.

    ``counts`` comes from ``failure_counts`` (several rows of one part and set
    add up), ``names`` are the filters' one-letter names in the order of the
    bits. Columns: part, filter_order, step (from 1), kept (left after the
    step), removed, redundant (fail the step's filter, but are gone already),
    unique_fails (fail no other filter), ``<tally>_lost`` (removed here and in
    the tally), shapley (what the filter removes, summed over all orders).
    """
    n = len(names)
    if not 1 <= n <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters, not {n}: every order is a row of the result")
    edges = F.array(*[
        F.struct(F.lit(s).alias("state"), F.lit(f).alias("filter"), F.lit(1 << f).alias("bit"), F.lit(w).alias("orders"))
        for s, f, w in lattice_edges(n)
    ])
    rows = counts.select("part", "failed", "n", *tallies, F.explode(edges).alias("e")).select("*", "e.*")
    left = F.col("failed").bitwiseAND(F.col("state")) == 0
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    per_edge = rows.groupBy("part", "state", "filter").agg(
        sum_where(left & ~fails, "n").alias("kept"),
        sum_where(left & fails, "n").alias("removed"),
        sum_where(~left & fails, "n").alias("redundant"),
        sum_where(F.col("failed") == F.col("bit"), "n").alias("unique_fails"),
        *[sum_where(left & fails, t).alias(f"{t}_lost") for t in tallies],
        F.first("orders").alias("orders"),
    )
    spark = counts.sparkSession
    shares = per_edge.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = [
        ("".join(names[f] for f in order), k + 1, sum(1 << f for f in order[:k]), order[k])
        for order in permutations(range(n))
        for k in range(n)
    ]
    # n! * n rows, a fixed number for a number of filters.
    steps = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, state int, filter int"))
    return per_edge.join(shares, ["part", "filter"]).join(steps, ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{t}_lost" for t in tallies], "shapley"
    )


def text_failures(text: Column, words: Column) -> list[Column]:
    """Failure conditions of four filters on the text alone.

    Under 100 words; fewer than 80 distinct words in 100; more than 10 capitals
    A-Z in 100 characters; holds one of the signs ``#$%&*|``. Case counts.
    """
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    return [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * capitals > 10 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five filters A to E: those of ``text_failures``, then E, a text that an earlier document has.

    ``docs``: doc_id, text, lang. ``labels``: doc_id, quality, toxic; a
    document counts as good or toxic if any of its labels is 1. Parts are the
    languages, null as an empty string. A null text counts as empty, and words
    end at ASCII white space. Of the rows with equal texts one passes E, that
    with the smallest doc_id (a row without doc_id only if none has one).
    No documents give no rows.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    rows = texts.select(
        "doc_id", "part", failure_mask(text_failures(F.col("text"), F.col("words"))).alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")
    )
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = [F.coalesce(F.col(c) == 1, F.lit(False)).alias(c) for c in ("good", "toxic")]
    kind = ["part", "good", "toxic"]
    # Copies of a text are counted per language and label before they meet, so a text
    # brings a few rows to its task, however many documents have it.
    kinds = rows.join(marks, "doc_id", "left").select("digest", "mask", "doc_id", "part", *marked).groupBy("digest", "mask", *kind).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first_id"), F.count("*").alias("n")
    )
    texts = kinds.groupBy("digest", "mask").agg(
        F.min(F.struct("first_id", *kind)).alias("first"), F.collect_list(F.struct(*kind, "n")).alias("kind")
    )
    first = F.struct(*[F.col("first")[c].alias(c) for c in kind], F.lit(1).cast("long").alias("n"), F.lit(False).alias("later"))
    later = F.transform("kind", lambda k: F.struct(
        *[k[c].alias(c) for c in kind],
        (k["n"] - F.when(F.struct(*[k[c] for c in kind]) == F.struct(*[F.col("first")[c] for c in kind]), 1).otherwise(0)).alias("n"),
        F.lit(True).alias("later"),
    ))
    counted = texts.select("mask", F.inline(F.concat(F.array(first), later)))
    failed = [F.col("mask").bitwiseAND(F.lit(1 << i)) != 0 for i in range(4)]
    counts = failure_counts(counted, "part", [*failed, F.col("later")], {c: F.col(c) for c in ("good", "toxic")}, "n")
    return audit(counts, list("ABCDE"), ["good", "toxic"])
