"""Connected regions of equal class on a raster, and their measures.

Cells are first contracted into horizontal runs (a window over each raster
row), which turns a long thin river into a few hundred nodes. Runs on
adjacent rows that share a class and touch are joined into a graph. Links inside
a band of raster rows are settled within one task per band; what is left, links
between bands, goes through alternating large-star / small-star rounds (Kiveris
et al., 2014), each round materialised to the shared checkpoint folder. A node id encodes (row, first column), so the smallest id
of a component is its first cell in (row, col) order.

Region measures come from sums over runs and run pairs only, never from a
whole region in one task: perimeter from the shared sides, and holes from
the Euler characteristic V - E + F of the closed cells (8-connected regions,
4-connected holes).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodmesh.session import cut_lineage

NODE_SHIFT = 4294967296  # 2**32: node id = row * 2**32 + first column
MAX_ROUNDS = 64
BAND_SHIFT = 32 + 8  # bands of 256 raster rows


def runs(cells: DataFrame, keys: list[str], cls: str) -> DataFrame:
    """Maximal horizontal runs of equal class: keys, cls, row, c0, c1, node."""
    w = Window.partitionBy(*keys, "row").orderBy("col")
    prev_col = F.lag("col").over(w)
    prev_cls = F.lag(cls).over(w)
    # A repeated cell (same column again) continues its run, so copies of a row never split it.
    starts = F.when((prev_col >= F.col("col") - 1) & (prev_cls == F.col(cls)), 0).otherwise(1)
    tagged = cells.select(*keys, "row", "col", cls).withColumn("_s", starts).withColumn(
        "_rid", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        tagged.groupBy(*keys, "row", "_rid")
        .agg(F.first(cls).alias(cls), F.min("col").alias("c0"), F.max("col").alias("c1"))
        .select(*keys, cls, "row", "c0", "c1", (F.col("row").cast("long") * NODE_SHIFT + F.col("c0")).alias("node"))
    )


def run_pairs(r: DataFrame, keys: list[str], cls: str, connectivity: int = 8) -> DataFrame:
    """Touching runs of equal class on consecutive rows: keys, u, v, cell and vertex overlaps."""
    a = r.select(*keys, cls, "row", F.col("c0").alias("a0"), F.col("c1").alias("a1"), F.col("node").alias("u"))
    b = r.select(
        *keys, cls, (F.col("row") - 1).alias("row"), F.col("c0").alias("b0"), F.col("c1").alias("b1"), F.col("node").alias("v")
    )
    reach = 1 if connectivity == 8 else 0
    touch = (F.col("b0") <= F.col("a1") + reach) & (F.col("b1") >= F.col("a0") - reach)
    hi = F.least("a1", "b1")
    lo = F.greatest("a0", "b0")
    return (
        a.join(b, [*keys, cls, "row"])
        .filter(touch)
        .select(
            *keys,
            "u",
            "v",
            F.greatest(hi - lo + 1, F.lit(0)).alias("cell_overlap"),
            F.greatest(hi - lo + 2, F.lit(0)).alias("vertex_overlap"),
        )
    )


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    both = edges.select(*keys, "u", "v").unionByName(edges.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy(*keys, "u").agg(F.min("v").alias("_mv")).select(*keys, "u", F.least("u", "_mv").alias("m"))
    return both.join(mins, [*keys, "u"]).filter(F.col("v") > F.col("u")).select(*keys, F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    o = edges.select(*keys, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(F.col("u") != F.col("v"))
    mins = o.groupBy(*keys, "u").agg(F.min("v").alias("m"))
    to_min = o.join(mins, [*keys, "u"]).filter(F.col("v") != F.col("m")).select(*keys, F.col("v").alias("u"), F.col("m").alias("v"))
    return to_min.unionByName(mins.select(*keys, "u", F.col("m").alias("v"))).distinct()


def components(nodes: DataFrame, edges: DataFrame, keys: list[str], max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label every node with the smallest node of its component: keys, node, label.

    ``edges`` (keys, u, v) is undirected. Every round is written to the
    shared checkpoint folder, so lineage stays one round long and a lost
    executor costs at most one round. Raises when the round limit is reached.
    """
    e = cut_lineage(edges.select(*keys, "u", "v"))
    for _ in range(max_rounds):
        e = cut_lineage(_small_star(_large_star(e, keys), keys))
        # Converged when every edge points at a root (a node with no parent).
        parents = e.select(*keys, F.col("v").alias("u"))
        unsettled = parents.join(e.select(*keys, "u"), [*keys, "u"], "left_semi").limit(1).count()
        if unsettled == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labelled = e.select(*keys, F.col("u").alias("node"), F.col("v").alias("label"))
    return nodes.select(*keys, "node").join(labelled, [*keys, "node"], "left").select(
        *keys, "node", F.coalesce("label", "node").alias("label")
    )


def _band(node: str) -> Column:
    return F.shiftright(node, BAND_SHIFT)


def band_labels(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Nodes linked inside their band of rows, with the smallest node that they reach there: keys, node, part."""
    schema = T.StructType([*(pairs.schema[k] for k in keys), T.StructField("node", T.LongType()), T.StructField("part", T.LongType())])

    def settle(key: tuple, links: pd.DataFrame) -> pd.DataFrame:
        parent: dict[int, int] = {}

        def root(n: int) -> int:
            while parent.setdefault(n, n) != n:
                parent[n] = n = parent[parent[n]]
            return n

        for u, v in zip(links["u"].tolist(), links["v"].tolist(), strict=True):
            a, b = root(u), root(v)
            parent[max(a, b)] = min(a, b)
        nodes = list(parent)
        return pd.DataFrame({**dict(zip(keys, key, strict=False)), "node": nodes, "part": [root(n) for n in nodes]})

    inside = pairs.filter(_band("u") == _band("v")).select(*keys, "u", "v", _band("u").alias("band"))
    return inside.groupBy(*keys, "band").applyInPandas(settle, schema)


def label_runs(cells: DataFrame, keys: list[str], cls: str, connectivity: int = 8) -> tuple[DataFrame, DataFrame]:
    """(runs with their region label, run pairs). Runs are materialised once and reused."""
    r = cut_lineage(runs(cells, keys, cls))
    pairs = cut_lineage(run_pairs(r, keys, cls, connectivity))
    parts = cut_lineage(r.join(band_labels(pairs, keys), [*keys, "node"], "left").withColumn("part", F.coalesce("part", "node")))
    across = pairs.filter(_band("u") != _band("v")).select(*keys, "u", "v")
    for end in ("u", "v"):
        across = across.join(parts.select(*keys, F.col("node").alias(end), F.col("part").alias(f"{end}_part")), [*keys, end])
    links = across.select(*keys, F.col("u_part").alias("u"), F.col("v_part").alias("v")).distinct()
    labels = components(parts.select(*keys, F.col("part").alias("node")).distinct(), links, keys)
    return parts.join(labels.withColumnRenamed("node", "part"), [*keys, "part"]).drop("part"), pairs


def first_cell(label: str = "label"):
    """(first_row, first_col) of a region from its label."""
    return (
        F.floor(F.col(label) / NODE_SHIFT).cast("int").alias("first_row"),
        F.pmod(F.col(label), F.lit(NODE_SHIFT)).cast("int").alias("first_col"),
    )


def cell_regions(cells: DataFrame, keys: list[str], cls: str, connectivity: int = 8) -> DataFrame:
    """Per cell: its region's first cell and size. Result: keys, row, col, first_row, first_col, size."""
    labelled, _ = label_runs(cells, keys, cls, connectivity)
    sizes = labelled.groupBy(*keys, "label").agg(F.sum(F.col("c1") - F.col("c0") + 1).alias("size"))
    return (
        labelled.join(sizes, [*keys, "label"])
        .select(*keys, "row", F.explode(F.sequence("c0", "c1")).alias("col"), *first_cell(), "size")
    )


def region_measures(cells: DataFrame, keys: list[str], cls: str) -> DataFrame:
    """8-connected regions of equal class with their size, perimeter (in cell sides) and ring count.

    Result: keys, first_row, first_col, cls, n_cells, sides, n_rings.
    """
    labelled, pairs = label_runs(cells, keys, cls, 8)
    length = F.col("c1") - F.col("c0") + 1
    per_run = labelled.groupBy(*keys, "label").agg(
        F.first(cls).alias(cls),
        F.sum(length).alias("n_cells"),
        F.sum(length - 1).alias("h_shared"),
        F.sum(2 * (length + 1)).alias("v_run"),
    )
    lab = labelled.select(*keys, F.col("node").alias("u"), "label")
    per_pair = pairs.join(lab, [*keys, "u"]).groupBy(*keys, "label").agg(
        F.sum("cell_overlap").alias("v_shared"), F.sum("vertex_overlap").alias("v_overlap")
    )
    m = per_run.join(per_pair, [*keys, "label"], "left").fillna(0, ["v_shared", "v_overlap"])
    faces = F.col("n_cells")
    shared = F.col("h_shared") + F.col("v_shared")
    edges = 4 * faces - shared
    vertices = F.col("v_run") - F.col("v_overlap")
    euler = vertices - edges + faces
    return m.select(
        *keys,
        *first_cell(),
        cls,
        F.col("n_cells").cast("long").alias("n_cells"),
        (4 * faces - 2 * shared).cast("long").alias("sides"),
        (2 - euler).cast("int").alias("n_rings"),
    )
