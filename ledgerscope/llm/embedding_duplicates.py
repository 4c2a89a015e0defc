"""Near-duplicate embeddings by lattice hashing.

Several tables each project the unit vectors at random into blocks of eight dimensions and
decode every block to its nearest point of the E8 lattice. A vector is filed under its own cell
and, block by block, under the neighbouring cell that it almost fell into. Only vectors of equal
length share cells. Those that do are candidates, sketches of sign bits sort out most of them,
and cosines confirm the rest.

Dense groups make no pairs. Two vectors within half the greatest angle of a third are linked
with each other, so each vector joins the class of such a pivot, and the links inside a class
are counted from its size. Only vectors of different classes are compared.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import stored
from ledgerscope.llm.components import components
from ledgerscope.llm.words import mix
from ledgerscope.session import ship_code

#: Vectors with a cosine of 0.9 share a cell of one of these tables with a chance of 0.95, and
#: closer ones more often; unrelated vectors do so with one of 0.003.
TABLES, BLOCKS, SCALE = 14, 2, 1.5
SIGN_BITS = 128


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest point with whole coordinates and an even sum."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(-1)[..., None]
    odd = near.sum(-1, keepdims=True) % 2 != 0
    step = np.where(np.take_along_axis(off, worst, -1) >= 0, 1.0, -1.0) * odd
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + step, -1)
    return near


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of every row of eight numbers, and a neighbour almost as near.

    E8 is all points with an even sum whose coordinates are all whole, or all whole and a half.
    Coordinates are returned doubled, as integers.
    """
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(-1) <= ((x - half) ** 2).sum(-1))[..., None]
    return np.rint(2 * np.where(first, whole, half)).astype(np.int64), np.rint(2 * np.where(first, half, whole)).astype(np.int64)


def cell_keys(units: np.ndarray, tables: int = TABLES, blocks: int = BLOCKS, scale: float = SCALE) -> np.ndarray:
    """Keys of all cells that each unit vector is filed under, blocks + 1 for each table. Vectors
    of another length have other keys."""
    draw = np.random.default_rng(7)
    keys = []
    for table in range(tables):
        projection = draw.standard_normal((units.shape[1], 8 * blocks)) * scale / math.sqrt(8)
        nearest, neighbour = lattice_points((units @ projection).reshape(len(units), blocks, 8))
        for block in range(blocks + 1):
            cell = nearest.copy()
            if block < blocks:
                cell[:, block] = neighbour[:, block]
            key = np.full(len(units), (units.shape[1] << 8) + table + 1, np.uint64)
            for coordinate in cell.reshape(len(units), -1).T:
                key = mix(key ^ coordinate.astype(np.uint64))
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _filed(vectors: DataFrame) -> DataFrame:
    """vec_id, unit, keys and sign bits of every vector that can be linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v or [], float) for v in batch["embedding"].to_pylist()]
            by_length = defaultdict(list)
            for i, v in enumerate(rows):
                if np.isfinite(v).all() and v.any():
                    by_length[len(v)].append(i)
            for size, good in by_length.items():
                signs = np.random.default_rng(11).standard_normal((size, SIGN_BITS))
                units = np.stack([rows[i] / np.abs(rows[i]).max() for i in good])
                units /= np.linalg.norm(units, axis=1)[:, None]
                bits = np.packbits(units @ signs > 0, axis=1).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"].take(pa.array(good)), "unit": pa.array(list(units), pa.list_(pa.float64())),
                    "keys": pa.array(list(cell_keys(units)), pa.list_(pa.int64())), "low": bits[:, 0], "high": bits[:, 1],
                })

    ship_code(vectors.sparkSession)
    return vectors.mapInArrow(run, "vec_id long, unit array<double>, keys array<long>, low long, high long")


def _differing(angle: Column | float) -> Column:
    """Sign bits in which two vectors at most that far apart differ: the mean and 5.5 deviations."""
    share = (F.lit(angle) if isinstance(angle, float) else angle) / math.pi
    return SIGN_BITS * share + 5.5 * F.sqrt(SIGN_BITS * share * (1 - share))


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(f"{a}low").bitwiseXOR(F.col(f"{b}low"))) + F.bit_count(F.col(f"{a}high").bitwiseXOR(F.col(f"{b}high")))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vectors (vec_id, embedding).

    Null and zero vectors, those with null or non-finite components and rows without a vec_id are
    linked with nothing and kept, and vectors only with others of their length. Rows that share a vec_id
    are one vector, the greatest of them. Other columns are ignored.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    filed = _filed(vectors.where("vec_id IS NOT NULL")).groupBy("vec_id").agg(F.max(F.struct("unit", "keys", "low", "high")).alias("v"))
    filed = stored(filed.select("vec_id", "v.*"))
    units = filed.select("vec_id", "unit")
    signs = filed.select("vec_id", "low", "high")
    cells = filed.select("vec_id", "low", "high", F.explode("keys").alias("cell"))

    def confirmed(pairs: DataFrame, least: float) -> DataFrame:
        one, other = (units.select(F.col("vec_id").alias(c), F.col("unit").alias(f"unit_{c}")) for c in "ab")
        dot = F.aggregate(F.zip_with("unit_a", "unit_b", lambda x, y: x * y), F.lit(0.0), lambda x, y: x + y)
        return pairs.join(one, "a").join(other, "b").where(dot >= least).select("a", "b")

    half = math.acos(cosine) / 2
    pivots = cells.groupBy("cell").agg(F.min(F.struct(F.col("vec_id").alias("b"), F.col("low").alias("p_low"), F.col("high").alias("p_high"))).alias("p"))
    near = cells.join(pivots.select("cell", "p.*"), "cell").where((F.col("vec_id") > F.col("b")) & (_apart("", "p_") <= _differing(half)))
    inside = confirmed(near.select(F.col("vec_id").alias("a"), "b").distinct(), math.cos(half) + 1e-12)
    pivot_of = inside.groupBy(F.col("a").alias("vec_id")).agg(F.min("b").alias("pivot"))
    classed = stored(signs.join(pivot_of, "vec_id", "left").withColumn("pivot", F.coalesce("pivot", "vec_id")))
    sizes = classed.groupBy("pivot").agg(F.count("*").alias("members"))

    heads = signs.select(F.col("vec_id").alias("pivot"), F.col("low").alias("h_low"), F.col("high").alias("h_high"))
    spread = sizes.join(heads, "pivot").withColumn("radius", F.when(F.col("members") > 1, F.lit(half)).otherwise(F.lit(0.0)))
    met = cells.select("vec_id", "cell").join(classed.select("vec_id", "pivot"), "vec_id").select("cell", "pivot").distinct().join(spread, "pivot")
    one, other = (met.select("cell", *(F.col(c).alias(f"{side}{c}") for c in ("pivot", "h_low", "h_high", "radius"))) for side in ("x_", "y_"))
    reach = F.lit(2 * half) + F.col("x_radius") + F.col("y_radius")
    classes = one.join(other, "cell").where((F.col("x_pivot") < F.col("y_pivot")) & (_apart("x_h_", "y_h_") <= _differing(reach))).select("x_pivot", "y_pivot").distinct()
    left, right = (classed.select(F.col("pivot").alias(f"{s}_pivot"), F.col("vec_id").alias(v), F.col("low").alias(f"{s}_low"), F.col("high").alias(f"{s}_high")) for s, v in (("x", "a"), ("y", "b")))
    pairs = classes.join(left, "x_pivot").join(right, "y_pivot").where(_apart("x_", "y_") <= _differing(2 * half)).select("a", "b")
    links = stored(confirmed(pairs, cosine))

    across = links.select(F.explode(F.array("a", "b")).alias("vec_id")).groupBy("vec_id").agg(F.count("*").alias("across"))
    joined = components(links.union(classed.select("vec_id", "pivot"))).withColumnRenamed("node", "vec_id")
    found = classed.join(sizes, "pivot").join(across, "vec_id", "left").join(joined, "vec_id", "left")
    found = found.select("vec_id", (F.col("members") - 1 + F.coalesce("across", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    out = vectors.select("vec_id").join(found, "vec_id", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
