"""Near-duplicate embeddings by an inverted multi-index.

Every vector is scaled to length one and cut into two halves. Each half has a codebook of
its own, and the two form a grid of cells: a vector lives in the cell of its nearest
centroid pair. To find the neighbours of a vector, the grid is walked in order of
increasing distance, up to a distance at which the target share of neighbours has been
reached; every vector met is then checked by its cosine.

The codebooks are fitted on at most ``CODEBOOK_SAMPLE`` vectors; every vector is indexed
and every vector is a query. Equal vectors are one node with a number of copies. A group
of thousands of near copies is counted in blocks, which return one row per vector and
link that connects it, never the pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapselens.llm.components import connected_components
from lapselens.llm.scratch import Scratch

# Vectors that the codebooks are fitted on, at most, and vectors per cell aimed at.
CODEBOOK_SAMPLE = 20_000
CELL_ROWS = 200
LARGEST_CODEBOOK = 256
# Vectors of a cell, and queries to it, that one block compares at most (on average).
BLOCK_ROWS = 2048
BLOCK_QUERIES = 8192


@dataclass
class Grid:
    """Codebooks of both halves, and how far beyond its own cell a query walks."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    def excess(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By half: squared distance to each centroid beyond that to the nearest one."""
        out = []
        for half, book in zip(_halves(unit), (self.first, self.second)):
            far = (half**2).sum(1)[:, None] - 2 * half @ book.T + (book**2).sum(1)
            out.append(far - far.min(1, keepdims=True))
        return out[0], out[1]

    def home(self, unit: np.ndarray) -> np.ndarray:
        one, two = self.excess(unit)
        return one.argmin(1) * len(self.second) + two.argmin(1)

    def walk(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The cells that one query visits, nearest first."""
        i, j = np.nonzero(one <= self.reach)[0], np.nonzero(two <= self.reach)[0]
        total = one[i][:, None] + two[j][None, :]
        a, b = np.nonzero(total <= self.reach)
        order = np.argsort(total[a, b], kind="stable")
        return (i[a] * len(self.second) + j[b])[order]


def _halves(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = unit.shape[1] // 2
    return unit[:, :middle], unit[:, middle:]


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codebook(rows: np.ndarray, size: int, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Centroids of a bounded sample, by k-means."""
    book = rows[random.choice(len(rows), size, replace=False)]
    for _ in range(rounds):
        nearest = ((book**2).sum(1) - 2 * rows @ book.T).argmin(1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, rows)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


def fit_grid(sample: np.ndarray, n_vectors: int, min_cosine: float, target_recall: float, seed: int = 7) -> Grid:
    """Codebooks for ``n_vectors`` vectors, and the reach that meets the target recall.

    The reach is measured on neighbours made for the purpose: each sampled vector is
    turned by the largest angle that still counts as a link, in a random direction.
    """
    random = np.random.default_rng(seed)
    size = int(min(max(1, round((n_vectors / CELL_ROWS) ** 0.5)), LARGEST_CODEBOOK, len(sample)))
    grid = Grid(*(_codebook(half, size, random) for half in _halves(sample)), reach=0.0)
    aside = random.normal(size=sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    turned = min_cosine * sample + (1 - min_cosine**2) ** 0.5 * aside
    one, two = grid.excess(sample)
    i, j = np.divmod(grid.home(turned), len(grid.second))
    at = np.arange(len(sample))
    grid.reach = float(np.quantile(one[at, i] + two[at, j], target_recall)) + 1e-9
    return grid


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.95, target_recall: float = 0.98
) -> DataFrame:
    """One row per vector: (vec_id, n_links, component_id, kept).

    ``n_links`` counts the other vectors found at a cosine of at least ``min_cosine``,
    copies included; ``component_id`` is the smallest id reachable over links, the own one
    included; ``kept`` marks the vector that stays of each component. A vector that is
    null, empty, all zero, or holds a null, NaN or infinite component links with nothing.
    Only vectors of one length are compared with each other. Repeated rows are copies of each other.
    An empty table gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vectors")
    given = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    sound = F.expr("exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    # Of single numbers only the sign counts.
    given = given.withColumn("vector", F.when(sound & (F.size("vector") == 1), F.transform("vector", F.signum).cast(given.schema["vector"].dataType)).otherwise(F.col("vector")))
    nodes = given.where(sound).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).where("node is not null")
    nodes = scratch.store(nodes, "nodes")
    # Each length of vectors has an index of its own.
    lengths = nodes.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).where("n > 1").orderBy("size").collect()
    if not lengths:
        return _result(given, nodes.select("vector", "node", "copies", F.lit(0).cast("bigint").alias("found"), F.col("node").alias("component")))
    found = None
    for size, n in lengths:
        part = _links(scratch, nodes.where(F.size("vector") == size), size, n, min_cosine, target_recall)
        found = part if found is None else found.unionByName(part)
    counts = found.groupBy("node").agg(F.sum("found").alias("found"))
    components = connected_components(scratch, found.select(F.col("node").alias("a"), F.col("joined").alias("b")))
    linked = nodes.join(counts, "node", "left").join(components, "node", "left")
    return _result(given, linked.select("vector", "node", "copies", F.coalesce("found", F.lit(0)).alias("found"), F.coalesce("component", "node").alias("component")))


def _links(scratch: Scratch, nodes: DataFrame, size: int, n: int, min_cosine: float, target_recall: float) -> DataFrame:
    """(node, found, joined): the links of ``n`` distinct vectors of one length."""
    chosen = nodes.where(F.expr(f"pmod(xxhash64(node), 1000000) < {CODEBOOK_SAMPLE / n * 1e6:.0f}")).select("vector").limit(2 * CODEBOOK_SAMPLE)
    grid = fit_grid(_unit(chosen.toPandas()["vector"]), n, min_cosine, target_recall)

    located = scratch.store(nodes.mapInPandas(_locate(grid), _with(nodes, "home int, visits array<int>")), f"located-{size}")
    cells = len(grid.first) * len(grid.second)
    # Both counts have one row per cell of the grid at most.
    rows, queries = np.ones(cells, dtype=int), np.ones(cells, dtype=int)
    for home, count in located.groupBy("home").count().collect():
        rows[home] = -(-count // BLOCK_ROWS)
    for cell, count in located.select(F.explode("visits").alias("cell")).groupBy("cell").count().collect():
        queries[cell] = -(-count // BLOCK_QUERIES)

    blocks = located.mapInPandas(
        _deal(rows, queries), T.StructType([*T.StructType.fromDDL("cell int, rows int, queries int, stored boolean").fields, *nodes.schema.fields])
    )
    compared = blocks.groupBy("cell", "rows", "queries").applyInPandas(_compare(grid, min_cosine), "node bigint, found bigint, joined bigint")
    return scratch.store(compared, f"found-{size}")


def _with(df: DataFrame, more: str) -> T.StructType:
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(more).fields])


def _result(given: DataFrame, groups: DataFrame) -> DataFrame:
    """Bring what is known of each distinct vector back to all rows that hold it."""
    joined = given.join(groups, "vector", "left")
    component = F.coalesce("component", "vec_id")
    n_links = F.coalesce(F.col("found") + F.col("copies") - 1, F.lit(0)).cast("bigint")
    return joined.select("vec_id", n_links.alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def _locate(grid: Grid):
    """Add the cell that each vector lives in and the cells it visits as a query."""

    def located(batches):
        for rows in batches:
            if len(rows):
                one, two = grid.excess(_unit(rows["vector"]))
                home = one.argmin(1) * len(grid.second) + two.argmin(1)
                yield rows.assign(home=home.astype("int32"), visits=[grid.walk(a, b).astype("int32") for a, b in zip(one, two)])

    return located


def _deal(row_parts: np.ndarray, query_parts: np.ndarray):
    """Send each vector to the blocks of its own cell, and as a query to those of all it visits."""

    def dealt(batches):
        for rows in batches:
            out = {k: [] for k in ("at", "cell", "rows", "queries", "stored")}

            def send(at, cell, row, query, stored):
                for k, v in zip(out, (at, cell, row, query, stored)):
                    out[k].append(v)

            for at, (node, home, visits) in enumerate(zip(rows["node"], rows["home"], rows["visits"])):
                mixed = (node * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF) >> 20
                for query in range(query_parts[home]):
                    send(at, home, mixed % row_parts[home], query, True)
                for cell in visits:
                    for row in range(row_parts[cell]):
                        send(at, cell, row, mixed % query_parts[cell], False)
            block = rows.iloc[out.pop("at")][["vector", "node", "copies"]].reset_index(drop=True)
            for at, (k, v) in enumerate(out.items()):
                block.insert(at, k, v)
            yield block

    return dealt


def _compare(grid: Grid, min_cosine: float):
    """Count the links between a block's queries and its vectors, and connect what is linked.

    A pair counts for both ends. If each end visits the other's cell, each counts the pair
    by its own visit; otherwise the end that does so counts it for both.
    """

    def compared(block: pd.DataFrame) -> pd.DataFrame:
        stored, queries = block[block["stored"]], block[~block["stored"]]
        out: list[tuple] = []
        if len(stored) and len(queries):
            there, asked = _unit(stored["vector"]), _unit(queries["vector"])
            one, two = grid.excess(there)
            i, j = np.divmod(grid.home(asked), len(grid.second))
            nodes, copies = stored["node"].to_numpy(), stored["copies"].to_numpy()
            root, for_stored = nodes.copy(), np.zeros(len(nodes), dtype=np.int64)
            for start in range(0, len(asked), 512):
                near = asked[start : start + 512] @ there.T >= min_cosine
                near &= queries["node"].to_numpy()[start : start + 512, None] != nodes
                for at in np.nonzero(near.any(1))[0]:
                    links, query = near[at], start + at
                    node, own = int(queries["node"].iat[query]), int(queries["copies"].iat[query])
                    for_stored[links & (one[:, i[query]] + two[:, j[query]] > grid.reach)] += own
                    roots = np.unique(root[links])
                    low = min(node, int(roots[0]))
                    root[np.isin(root, roots)] = low
                    out.append((node, int(copies[links].sum()), low))
                    out += [(int(r), 0, low) for r in roots if r != low]
            out += [(int(nodes[k]), int(for_stored[k]), int(nodes[k])) for k in np.nonzero(for_stored)[0]]
        return pd.DataFrame(out, columns=["node", "found", "joined"]).astype("int64")

    return compared
