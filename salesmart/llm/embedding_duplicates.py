"""Near-duplicate embeddings: every vector against every other, exactly, in tiles.

Vectors are rotated onto their principal components, so the first few coordinates hold
most of each product. A tile of vector pairs adds up the products a few coordinates at a
time; the lengths of what is left of two vectors bound what the rest can still add, and the
tile stops once no pair can reach the threshold. Vectors are sorted along the first
component, so most tiles compare vectors that lie apart and stop early.

The same bound decides which vectors meet at all. Unit vectors whose cosine reaches the
threshold lie close together, so in every coordinate too. The first coordinates are cut into
cells of that width, and a vector only travels to its own cell and those beside it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components, spanning_links
from salesmart.sources.storage import cut_lineage

MIN_COSINE = 0.95
BLOCK_VECTORS = 4_096  # compared with as many others in one group
TILE_VECTORS = 512
STEP = 16  # coordinates added at a time
CELL_AXES = 2  # coordinates cut into cells
MIN_CELL = 0.1  # narrower cells would be many
_ROUNDING = 1e-9


def _unit_vectors(embeddings: pd.Series) -> np.ndarray:
    vectors = np.stack([np.asarray(v, np.float64) for v in embeddings])
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # first, so that squares stay finite
    vectors /= largest
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def principal_components(vectors: DataFrame) -> np.ndarray:
    """The principal components of all unit vectors, as columns, the widest spread first."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                unit = _unit_vectors(batch["embedding"])
                total = total + unit.T @ unit
        if not np.isscalar(total):
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    sums = (vectors.select("embedding").mapInPandas(moments, "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas())
    side = round(len(sums) ** 0.5)
    return np.linalg.eigh(sums["value"].to_numpy().reshape(side, side))[1][:, ::-1]


def _cells(vectors: DataFrame, axes: np.ndarray, width: float) -> DataFrame:
    """``vec_id``, ``embedding`` and the cell (``x``, ``y``) of every vector."""
    leading = np.ascontiguousarray(axes[:, :CELL_AXES].T)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = _unit_vectors(batch["embedding"])
                # Row by row, so that a vector's cell does not depend on its batch.
                cells = [np.floor((unit * axis).sum(axis=1) / width).astype(int) for axis in leading]
                yield batch.assign(x=cells[0], y=cells[1] if len(cells) > 1 else 0)

    return vectors.select("vec_id", "embedding").mapInPandas(place, "vec_id long, embedding array<double>, x int, y int")


def _meetings(cells: Counter) -> list[tuple[int, int, int, int, list[tuple[int, int]]]]:
    """For every cell its first block, its number of blocks, and the blocks that its vectors
    have to meet, as ranges: its own and those of the cells beside it."""
    ranges, first = {}, 0
    for cell, n in sorted(cells.items()):
        blocks = -(-n // BLOCK_VECTORS)
        ranges[cell] = (first, first + blocks - 1)
        first += blocks
    steps = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    return [(x, y, low, high - low + 1, [ranges[x + i, y + j] for i, j in steps if (x + i, y + j) in ranges])
            for (x, y), (low, high) in ranges.items()]


def _tile(x: np.ndarray, y: np.ndarray, rest_x: np.ndarray, rest_y: np.ndarray, least: float) -> np.ndarray | None:
    """Which pairs reach ``least``; None if it stopped early because none can."""
    product = np.zeros((len(x), len(y)))
    for step, start in enumerate(range(0, x.shape[1], STEP)):
        product += x[:, start:start + STEP] @ y[:, start:start + STEP].T
        if (product + np.outer(rest_x[:, step], rest_y[:, step])).max() < least - _ROUNDING:
            return None
    return product >= least


def _compare(pair: pd.DataFrame, axes: np.ndarray, least: float) -> Iterator[pd.DataFrame]:
    """Compare the pair's two blocks, or a block with itself."""

    def prepared(block: pd.DataFrame):
        turned = _unit_vectors(block["embedding"]) @ axes
        order = np.argsort(turned[:, 0])
        turned = turned[order]
        tails = np.cumsum((turned * turned)[:, ::-1], axis=1)[:, ::-1]
        tails = np.concatenate([tails[:, STEP::STEP], np.zeros((len(turned), 1))], axis=1)
        return block["vec_id"].to_numpy()[order], turned, np.sqrt(tails)

    one, other = (pair[pair["block"] == b] for b in (pair["block"].min(), pair["block"].max()))
    itself = pair["block"].nunique() == 1
    if itself and pair["low"].iat[0] != pair["high"].iat[0]:
        return  # the other block is empty
    ids, x, rest_x = prepared(one)
    others, y, rest_y = (ids, x, rest_x) if itself else prepared(other)
    for i in range(0, len(x), TILE_VECTORS):
        for j in range(0, len(y), TILE_VECTORS):
            a, b = slice(i, i + TILE_VECTORS), slice(j, j + TILE_VECTORS)
            linked = _tile(x[a], y[b], rest_x[a], rest_y[b], least)
            if linked is None:
                continue
            linked &= ids[a, None] != others[b]
            if linked.any():
                nodes, lows = spanning_links(linked, ids[a], others[b])
                yield pd.DataFrame({"vec_id": nodes, "low": lows, "n": 0})
                yield pd.DataFrame({"vec_id": ids[a], "low": ids[a], "n": linked.sum(axis=1)})
                if not itself:  # else the mirrored tile counts these
                    yield pd.DataFrame({"vec_id": others[b], "low": others[b], "n": linked.sum(axis=0)})


def _links(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Links among sound vectors of one length, as ``vec_id``, ``low`` (another vector of its
    component) and ``n`` (links to add to its number)."""
    spark = vectors.sparkSession
    turned = principal_components(vectors)
    axes = spark.sparkContext.broadcast(turned)
    width = max(np.sqrt(max(2 - 2 * min_cosine, 0)), MIN_CELL) + _ROUNDING
    placed = _cells(vectors, turned, width)
    # At most a few hundred cells, as coordinates lie between -1 and 1.
    cells = Counter({(r["x"], r["y"]): r["count"] for r in placed.groupBy("x", "y").count().collect()})
    meetings = spark.createDataFrame(_meetings(cells),
                                     "x int, y int, first int, blocks int, near array<struct<low: int, high: int>>")

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        found = list(_compare(pair, axes.value, min_cosine))
        if not found:
            return pd.DataFrame({"vec_id": [], "low": [], "n": []}, dtype=np.int64)
        return pd.concat(found).groupby(["vec_id", "low"], as_index=False)["n"].sum()

    # Each pair of blocks meets in one group of bounded size.
    block = (F.col("first") + F.pmod(F.xxhash64("vec_id"), "blocks")).cast("int")
    others = F.flatten(F.transform("near", lambda r: F.sequence(r["low"], r["high"])))
    met = placed.join(F.broadcast(meetings), ["x", "y"]).select(
        "vec_id", "embedding", block.alias("block"), F.explode(others).alias("with"))
    pairs = met.select("vec_id", "embedding", "block", F.least("block", "with").alias("low"),
                       F.greatest("block", "with").alias("high"))
    return cut_lineage(pairs.groupBy("low", "high").applyInPandas(compare, "vec_id long, low long, n long"))


def link_embeddings(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with a cosine of at least ``min_cosine``),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether that is
    the vector itself), one row per row of ``vectors``.

    Vectors that are null, empty, zero, or hold a null or non-finite number link with
    nothing, nor do those without an id. Vectors link only with others of as many
    coordinates. Rows that share an id do not link with each other. Other columns are ignored.
    """
    number = F.col("embedding").cast("array<double>")
    usable = F.forall(number, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = vectors.select("vec_id", number.alias("embedding")).where(
        F.col("vec_id").isNotNull() & usable & F.exists(number, lambda v: v != 0))
    # One comparison for each length; a table of embeddings has one, or one for each model.
    lengths = [r[0] for r in sound.groupBy(F.size("embedding")).count().where("count > 1").collect()]
    found = vectors.sparkSession.createDataFrame([], "vec_id long, low long, n long")
    for length in lengths:
        found = found.unionByName(_links(sound.where(F.size("embedding") == length), min_cosine))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    classes = connected_components(found.select("vec_id", "low")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(counts, "vec_id", "left").join(classes, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
