"""All pairs of vectors within a cosine threshold, by traversing cover trees.

Unit vectors with cosine c are sqrt(2 - 2c) apart, so the search is one for near
neighbours.  Distinct vectors are dealt to blocks of bounded size, and every
block gets a cover tree: nested levels whose nodes cover their points within a
radius that halves from level to level.  Any two trees (and each with itself) are
traversed together.  A pair of nodes whose centres are farther apart than the
threshold and both covering radii allow is dropped with all below it; one that
lies wholly within the threshold counts as linked without a look at its points.
Only what is left at the bottom is computed point by point, in double precision.

Trees meet by a Cartesian product of their partitions, which reads the stored
trees and writes no copies of them.  On data without clusters no bound can drop
much, and the computation is that of comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.runtime import cut_lineage

MIN_COSINE = 0.9
BLOCK_VECTORS = 4096
#: Partitions of trees: no vector's links are written more often than this.
PARTITIONS = 32
#: Vectors of many dimensions without clusters are farther apart than the first
#: radius, so that each is a node by itself, with the closest bound.
RADII = (0.5, 0.25, 0.125)
#: About how many pairs of nodes are held at once.
_HELD = 1 << 19
#: Rounding may move a distance by less than this.
_SAFE = 1e-6
#: The same for a cosine in single precision.
_ROUGH = 1e-4


def _unit(vector: list | None) -> bytes | None:
    """The vector at length 1, or null if it has no direction."""
    v = np.array(vector if vector is not None else [], np.float64)
    with np.errstate(all="ignore"):
        largest = np.abs(v).max(initial=0)
        v = v / largest
        v = v / np.sqrt(v @ v)
    return v.tobytes() if len(v) and np.isfinite(v).all() and np.isfinite(largest) else None


def _apart(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _crowded(points: np.ndarray) -> np.ndarray:
    """Whether each point may have another one within the first radius."""
    rough, least = points.astype(np.float32), 1 - RADII[0] ** 2 / 2 - _ROUGH
    near = [np.count_nonzero(rough[k : k + 1024] @ rough.T >= least, axis=1) for k in range(0, len(points), 1024)]
    return np.concatenate([np.empty(0, np.int64), *near]) > 1


def build_tree(points: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """An order of the points and the levels of their cover tree.

    A node is (centre, begin, end, first child, end of children) with places in
    that order; the last level has one node per point.  A node's centre is the
    first of its points and also a centre on every lower level.  Points without
    others near them come last, as nodes of their own on every level.
    """
    crowded = _crowded(points)
    order, alone = np.flatnonzero(crowded), np.flatnonzero(~crowded)
    parents = [(0, len(order))]
    levels: list[list[list[int]]] = []
    for radius in (*RADII, 0.0):
        nodes: list[list[int]] = []
        for number, (begin, end) in enumerate(parents):
            first, left, sorted_points = len(nodes), order[begin:end], [order[:0]]
            at = begin
            while len(left):
                if radius and len(left) > 1:
                    near = _apart(points[left] @ points[left[0]]) <= radius
                    near[0] = True
                else:
                    near = np.arange(len(left)) == 0
                sorted_points.append(left[near])
                nodes.append([at, at, at + int(near.sum()), 0, 0])
                at, left = nodes[-1][2], left[~near]
            order[begin:end] = np.concatenate(sorted_points)
            if levels:
                levels[-1][number][3:] = first, len(nodes)
        levels.append(nodes)
        parents = [(n[1], n[2]) for n in nodes]
    place, out = len(order) + np.arange(len(alone)), []
    for nodes, below in zip(levels, [*levels[1:], None]):
        child = place * 0 if below is None else len(below) + np.arange(len(alone))
        single = np.stack([place, place, place + 1, child, child + (below is not None)], axis=1)
        out.append(np.concatenate([np.array(nodes, np.int64).reshape(-1, 5), single]))
    return np.concatenate([order, alone]), out


def covering_radii(points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The largest distance from each node's centre to one of its points."""
    centre = np.repeat(nodes[:, 0], nodes[:, 2] - nodes[:, 1])
    far = np.maximum.reduceat(_apart(np.einsum("ij,ij->i", points, points[centre])), nodes[:, 1])
    return np.where(nodes[:, 2] - nodes[:, 1] > 1, far, 0)


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, each with the range's place."""
    length = end - begin
    which = np.repeat(np.arange(len(begin)), length)
    return np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + begin[which], which


def _portions(sizes: np.ndarray) -> Iterator[slice]:
    """Slices whose sizes add up to about ``_HELD`` at most."""
    ends = np.flatnonzero(np.diff(np.cumsum(sizes) // _HELD)) + 1
    for begin, end in zip([0, *ends], [*ends, len(sizes)]):
        yield slice(begin, end)


def _first_meetings(a: np.ndarray, ra: np.ndarray, b: np.ndarray, rb: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of centres that the radii allow to have links below them: in single
    precision, with room for its error, since this only drops pairs."""
    a, b = a.astype(np.float32), b.astype(np.float32)
    reach = (ra + float(_apart(np.array(MIN_COSINE)))).astype(np.float32)[:, None]
    # Nodes of one point, the many at the end, share a bound.
    wide = int(np.flatnonzero(rb).max(initial=-1)) + 1
    step = max(1, _HELD // max(1, len(b)))
    for k in range(0, len(a), step):
        mine = reach[k : k + step]
        met = np.empty((len(mine), len(b)), bool)
        cosine = a[k : k + step] @ b.T
        np.greater_equal(cosine[:, :wide], 1 - _ROUGH - (mine + rb[:wide].astype(np.float32)) ** 2 / 2, out=met[:, :wide])
        np.greater_equal(cosine[:, wide:], 1 - _ROUGH - mine**2 / 2, out=met[:, wide:])
        i, j = np.divmod(np.flatnonzero(met), len(b))
        if len(i):
            yield i + k, j


def dual_traversal(a: np.ndarray, a_levels: list, b: np.ndarray, b_levels: list) -> Iterator[tuple[np.ndarray, ...]]:
    """Linked ranges of points: begin and end in ``a``, begin and end in ``b``."""
    limit = float(_apart(np.array(MIN_COSINE)))
    radii = [(covering_radii(a, na), covering_radii(b, nb)) for na, nb in zip(a_levels, b_levels)]

    def below(level: int, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        na, nb, (ra, rb) = a_levels[level], b_levels[level], radii[level]
        cosine = np.concatenate([np.empty(0)] + [
            np.einsum("ij,ij->i", a[na[i[k : k + 16384], 0]], b[nb[j[k : k + 16384], 0]]) for k in range(0, len(i), 16384)
        ])
        apart, reach = _apart(cosine), ra[i] + rb[j]
        # Two points are linked or not, whatever the level.
        points = (na[i, 2] - na[i, 1] == 1) & (nb[j, 2] - nb[j, 1] == 1)
        whole = np.where(points, cosine >= MIN_COSINE, apart + reach < limit - _SAFE)
        some = ~whole & ~points & (apart <= limit + reach + _SAFE)
        yield na[i[whole], 1], na[i[whole], 2], nb[j[whole], 1], nb[j[whole], 2]
        # Each child of one node with each child of the other.
        i, j = i[some], j[some]
        for part in _portions(na[i, 4] - na[i, 3]):
            ca, which = _ranges(na[i[part], 3], na[i[part], 4])
            met = j[part][which]
            for few in _portions(nb[met, 4] - nb[met, 3]):
                cb, again = _ranges(nb[met[few], 3], nb[met[few], 4])
                if len(cb):
                    yield from below(level + 1, ca[few][again], cb)

    for i, j in _first_meetings(a[a_levels[0][:, 0]], radii[0][0], b[b_levels[0][:, 0]], radii[0][1]):
        yield from below(0, i, j)


def _merged(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest number that each is connected with, after links x-y joined those
    that ``root`` connects."""
    new = root[x] != root[y]
    x, y = x[new], y[new]
    while len(x):
        least = np.minimum(root[x], root[y])
        new = root.copy()
        for at in (x, y, root[x], root[y]):
            np.minimum.at(new, at, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root


def _tree_of_block(key: tuple, table: pa.Table) -> pa.Table:
    units = np.stack([np.frombuffer(u, np.float64) for u in table.column("unit").to_pylist()])
    order, levels = build_tree(units)
    row = {
        "ids": table.column("rep").to_numpy()[order].tobytes(), "weights": table.column("weight").to_numpy()[order].tobytes(),
        "points": units[order].tobytes(), "levels": [n.astype(np.int32).tobytes() for n in levels],
    }
    return pa.table({"width": [key[0].as_py()], "block": [key[1].as_py()]} | {k: [v] for k, v in row.items()},
                    schema=pa.schema([("width", pa.int32()), ("block", pa.int64()), ("ids", pa.binary()), ("weights", pa.binary()),
                                      ("points", pa.binary()), ("levels", pa.list_(pa.binary()))]))


def _links_of_pair(ids_a, w_a, a, la, ids_b, w_b, b, lb, one: bool) -> tuple[np.ndarray, ...]:
    """For each vector of two blocks that has links there: its id, the copies linked,
    and the first vector that it is connected with in these blocks."""
    shift = 0 if one else len(ids_a)
    total = np.zeros(shift + len(ids_b) + 1, np.int64)
    sum_a, sum_b = np.r_[0, np.cumsum(w_a)], np.r_[0, np.cumsum(w_b)]
    root = np.arange(len(total) - 1)
    for a0, a1, b0, b1 in dual_traversal(a, la, b, lb):
        in_b = sum_b[b1] - sum_b[b0]
        np.add.at(total, a0, in_b)
        np.add.at(total, a1, -in_b)
        if not one:
            in_a = sum_a[a1] - sum_a[a0]
            np.add.at(total, shift + b0, in_a)
            np.add.at(total, shift + b1, -in_a)
        points_a, which = _ranges(a0, a1)
        root = _merged(root, points_a, shift + b0[which])
        points_b, again = _ranges(b0, b1)
        root = _merged(root, a0[again], shift + points_b)
    ids = ids_a if one else np.concatenate([ids_a, ids_b])
    counts = np.cumsum(total)[:-1]
    linked = counts > 0
    return ids[linked], counts[linked], ids[root][linked]


def _combined(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """The links found in several pairs of blocks, with one row per vector."""
    rep, linked, other = (np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*found))
    ids, place = np.unique(np.concatenate([rep, other]), return_inverse=True)
    counts = np.zeros(len(ids), np.int64)
    np.add.at(counts, place[: len(rep)], linked)
    return ids, counts, ids[_merged(np.arange(len(ids)), place[: len(rep)], place[len(rep) :])]


_TREE = ("block", "ids", "weights", "points", "levels")


def _links_of_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links between the trees of each row, together for all rows of a task."""
    found = [(np.empty(0, np.int64),) * 3]
    for batch in batches:
        for row in range(batch.num_rows):
            sides = []
            for first in (0, len(_TREE)):
                ids, weights, points = (np.frombuffer(batch.column(first + c)[row].as_buffer(), t) for c, t in ((1, "i8"), (2, "i8"), (3, "f8")))
                levels = [np.frombuffer(n.as_buffer(), np.int32).reshape(-1, 5).astype(np.int64) for n in batch.column(first + 4)[row]]
                sides += [ids, weights, points.reshape(len(ids), -1), levels]
            found.append(_links_of_pair(*sides, one=batch.column(0)[row] == batch.column(len(_TREE))[row]))
            if sum(len(f[0]) for f in found) > 2 * len(found[0][0]) + 100_000:
                found = [_combined(found)]
    rep, linked, other = _combined(found)
    yield pa.RecordBatch.from_arrays([pa.array(rep), pa.array(linked), pa.array(other)], names=["rep", "linked", "other"])


def tree_pairs(trees: DataFrame) -> DataFrame:
    """Each tree beside every tree from itself on with vectors of the same length.

    Tasks read the partitions that they pair, so the trees are never shuffled.
    """
    sides = [trees.coalesce(PARTITIONS).select(F.col("width").alias(f"width_{s}"), *[F.col(c).alias(f"{c}_{s}") for c in _TREE]) for s in "ab"]
    return (
        sides[0].hint("shuffle_replicate_nl").join(sides[1], F.expr("width_a = width_b and block_a <= block_b"))
        .select(*[f"{c}_{s}" for s in "ab" for c in _TREE])
    )


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n_links (others with a cosine of at least
    0.9), component_id (the smallest vec_id reachable by links) and kept.

    A vector that is null, empty or zero or that holds null or non-finite
    numbers links with nothing, and vectors of different length don't link.
    """

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([_unit(v) for v in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["vec_id", "unit"])

    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), embedding).mapInArrow(units, "vec_id long, unit binary")
    rows = cut_lineage(rows.withColumn("same", F.md5("unit")))
    distinct = cut_lineage(
        rows.where("unit is not null").groupBy("same")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("weight"), F.first("unit").alias("unit"))
        .withColumn("width", F.length("unit"))
    )
    blocks = distinct.groupBy("width").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    trees = cut_lineage(
        distinct.join(F.broadcast(blocks), "width")
        .groupBy("width", F.pmod(F.xxhash64("same"), "blocks").alias("block"))
        .applyInArrow(_tree_of_block, "width int, block long, ids binary, weights binary, points binary, levels array<binary>")
    )
    met = cut_lineage(tree_pairs(trees).mapInArrow(_links_of_trees, "rep long, linked long, other long"))
    groups = connected_components(met, "rep", "other")
    per_vector = (
        distinct.select("same", "rep").join(met.groupBy("rep").agg(F.sum("linked").alias("linked")), "rep")
        .join(groups, F.col("rep") == F.col("node"), "left")
        .select("same", "linked", F.coalesce("component", "rep").alias("component"))
    )
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "same").join(per_vector, "same", "left").select(
        "vec_id", F.coalesce(F.col("linked") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
