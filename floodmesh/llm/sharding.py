"""A uniform shuffle into shards of exact size.

Rows lie in blocks. A matrix drawn from the multivariate hypergeometric
distribution says how many rows each block sends to each shard, as a uniform
shuffle of all rows would. Each block is permuted and cut by its row of the
matrix; after the exchange the rows of each shard are permuted again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodmesh.session import write_round

BLOCK_ROWS = 200_000


def communication_matrix(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard; shard sizes are at most one apart."""
    rng = np.random.default_rng(seed)
    total = sum(blocks)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    matrix = np.zeros((len(blocks), shards), np.int64)
    for b, n in enumerate(blocks):
        left = n
        rest = int(room.sum())
        for s in range(shards):
            rest -= int(room[s])
            if left:
                matrix[b, s] = _hypergeometric(rng, int(room[s]), rest, left)
            left -= matrix[b, s]
        room -= matrix[b]
    return matrix


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """One draw. NumPy takes no populations of a billion and more; for those the
    distribution is summed up from the ratios of neighbouring probabilities. What
    lies beyond ``reach`` of the mode is less likely than a random number can tell."""
    total = good + bad
    if total < 1_000_000_000:
        return int(rng.hypergeometric(good, bad, n))
    mode = (n + 1) * (good + 1) // (total + 2)
    reach = 50 + int(12 * (n * (good / total) * (bad / total) * ((total - n) / (total - 1))) ** 0.5)
    k = np.arange(max(0, n - bad, mode - reach), min(n, good, mode + reach) + 1)
    ratios = (good - k[:-1]) / k[1:] * ((n - k[:-1]) / (bad - n + k[1:]))
    logs = np.r_[0.0, np.cumsum(np.log(ratios))]
    upto = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(upto, rng.random() * upto[-1], "right")])


def _order(seed: int, columns: list[str]) -> list[Column]:
    """A random order that a repeated task reproduces; rows equal in it are equal in all columns."""
    return [F.xxhash64(F.lit(seed), *columns), F.xxhash64(F.lit(seed + 1), *columns)]


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """All columns of ``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0).

    Shard sizes are at most one apart. Nulls, repeated rows and empty tables
    are allowed; columns of the input named shard or slot are replaced. The
    shuffle is a function of the rows and the seed: it does not depend on how
    they are partitioned. The matrix has one line for ``BLOCK_ROWS`` rows.
    """
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    total = rows.count()
    n_blocks = max(1, -(-total // BLOCK_ROWS))
    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit(seed + 2), *columns), F.lit(n_blocks)).cast("int"))
    held = {r["_block"]: r["count"] for r in blocked.groupBy("_block").count().collect()}
    matrix = communication_matrix([held.get(b, 0) for b in range(n_blocks)], shards, seed)
    ends = rows.sparkSession.createDataFrame([(b, line) for b, line in enumerate(matrix.cumsum(axis=1).tolist())], "_block int, _ends array<long>")
    place = F.row_number().over(Window.partitionBy("_block").orderBy(*_order(seed, columns)))
    n_pieces = max(1, -(-total // (shards * BLOCK_ROWS)))
    dealt = write_round(
        blocked.withColumn("_place", place)
        .join(ends, "_block")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place"))))
        .withColumn("_piece", F.pmod(F.xxhash64(F.lit(seed + 3), *columns), F.lit(n_pieces)).cast("int"))
        .select(*columns, "shard", "_piece"),
        "dealt",
    )
    sizes = dealt.groupBy("shard", "_piece").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_piece")) - F.col("count")
    again = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy(*_order(seed + 4, columns)))
    return (
        dealt.withColumn("_again", again)
        .join(sizes.select("shard", "_piece", before.alias("_before")), ["shard", "_piece"])
        .select(*columns, "shard", (F.col("_before") + F.col("_again") - 1).alias("slot"))
    )
