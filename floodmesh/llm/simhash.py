"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint has a bit set where more than half of the hashes of a text's
shingles have it set. Fingerprints are cut into segments, and each segment has a
table from its value to the fingerprints that hold it. Two fingerprints a few
bits apart differ by at most one bit in some segment. So for every fingerprint
the values within one bit of its segments are looked up, and what the tables
return is linked after a check of its complete distance.

A value that very many fingerprints share would return long lists of pairs. Its
fingerprints meet at whole fingerprints that lie between them instead, where one
link each is enough to connect them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmesh.llm.common import slices
from floodmesh.operators.regions import components
from floodmesh.session import write_round

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
SEED = 42
BITS = 64
MOST_BITS = 4
# A segment's value with more fingerprints than this takes the way for crowded values.
CROWDED = 100


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text's runs of ``shingle`` words; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(r, SEED) for r in runs], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, text_hash and fingerprint (a signed 64-bit integer) of every row; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(t or "", shingle) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(found, pa.int64())], ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flipped(positions: range, bits: int) -> list[int]:
    """Masks that flip exactly this many of the positions."""
    return [_signed(sum(1 << p for p in chosen)) for chosen in combinations(positions, bits)]


def _segments(max_distance: int) -> list[tuple[range, int]]:
    """Bit positions and ball radius of each segment.

    Were two fingerprints further apart than its radius in every segment, they
    would differ by more than ``max_distance`` bits in all.
    """
    n = max(2, max_distance // 2 + 1)
    edges = [BITS * i // n for i in range(n + 1)]
    radius, rest = divmod(max_distance, n)
    return [(range(edges[i], edges[i + 1]), radius if i <= rest else radius - 1) for i in range(n)]


def _masked(fingerprint: Column, positions: range) -> Column:
    return fingerprint.bitwiseAND(F.lit(_signed(sum(1 << p for p in positions))))


def _entry(segment: int, value: Column) -> Column:
    return F.struct(F.lit(segment).alias("segment"), value.alias("value"))


def _close(u: Column, v: Column, max_distance: int) -> Column:
    return (u != v) & (F.bit_count(u.bitwiseXOR(v)) <= max_distance)


def links(distinct: DataFrame, max_distance: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links (u, v) that connect all fingerprints within ``max_distance`` bits, 1 to 4.

    Every pair so close is linked, or connected by way of fingerprints that lie
    within the distance of each other. ``crowded`` is the number of fingerprints
    above which a segment's value is searched by whole fingerprints; it changes
    the links returned but never what they connect.
    """
    if not 1 <= max_distance <= MOST_BITS:
        raise ValueError(f"max_distance must be 1 to {MOST_BITS}")
    fp = F.col("fingerprint")
    own, near = [], []
    for i, (positions, radius) in enumerate(_segments(max_distance)):
        value = _masked(fp, positions)
        own.append(_entry(i, value))
        near.append(own[-1])
        if radius:
            # Of two values one bit apart, one has the bit set; it finds the other by clearing it.
            near += [F.when(fp.bitwiseAND(F.lit(m)) != 0, _entry(i, value.bitwiseXOR(F.lit(m)))) for m in _flipped(positions, 1)]
    key = ["segment", "value"]
    table = distinct.select(F.explode(F.array(*own)).alias("key"), fp.alias("v")).select("key.*", "v")
    sizes = table.groupBy(*key).count()
    lookups = distinct.select(F.explode(F.array(*near)).alias("key"), fp.alias("u")).where("key is not null").select("key.*", "u")
    hits = write_round(lookups.join(sizes, key), "segment-hits")
    u, v = F.col("u"), F.col("v")
    found = hits.where(F.col("count") <= crowded).join(table, key).where(_close(u, v, max_distance))
    many = hits.where(F.col("count") > crowded).select(u.alias("fingerprint")).distinct()
    return found.select("u", "v").union(_links_between(many, max_distance)).distinct()


def _links_between(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all fingerprints within ``max_distance`` bits, without a list of pairs.

    Two such fingerprints share a key on the way between them: at most half the
    distance (rounded down) from one, and at most half (rounded up) from the
    other. All that come to a key are linked to the smallest of the nearer kind.
    """
    inner, outer = max_distance // 2, max_distance - max_distance // 2
    masks = [(m, bits <= inner) for bits in range(outer + 1) for m in _flipped(range(BITS), bits)]
    ways = F.array(*[F.struct(F.lit(m).alias("flip"), F.lit(near).alias("near")) for m, near in masks])
    ball = distinct.select("fingerprint", F.explode(ways).alias("way")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("way.flip")).alias("key"), "way.near"
    )
    centres = ball.groupBy("key").agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("v"), F.count("*").alias("n")).where("v is not null and n > 1")
    pairs = ball.join(centres, "key").select(F.col("fingerprint").alias("u"), "v")
    return pairs.where(_close(F.col("u"), F.col("v"), max_distance)).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Groups of texts whose fingerprints are linked by at most ``max_distance`` bits.

    Result: doc_id, text_hash, fingerprint (16 hexadecimal digits), component_id
    (the smallest doc_id that can be reached), cluster (a number that only the
    rows of one group share). Empty, null and wordless texts have
    fingerprint zero and are linked like others. A row without doc_id belongs
    to its component but never names it, unless all are without. Repeated rows stay.
    """
    marked = write_round(fingerprints(docs, shingle), "fingerprints")
    distinct = write_round(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = components(distinct.withColumnRenamed("fingerprint", "node"), links(distinct.select("fingerprint"), max_distance), [])
    named = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "label").select("fingerprint", "component_id", F.col("label").alias("cluster"))
    return marked.join(groups, "fingerprint").select("doc_id", "text_hash", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "cluster")
