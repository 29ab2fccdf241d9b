"""Cluster near-duplicate embeddings with an exact range join on angular distance.

Pivots are chosen by farthest-first traversal, so each cluster gets its own. Every distinct vector
is assigned to the Voronoi cell of its nearest pivot (its home cell), and probes the other cells in
which the triangle inequality cannot rule out a match. Small neighboring cells are grouped into a
district, so a probe vector is shuffled to them only once. A large district is split into blocks
(the build side), and its probe vectors into lanes. Each block is joined with itself and with each
lane as an independent, bounded unit of work.

Pruning depends on the data: it is effective for clustered vectors or a high threshold, and
negligible for vectors spread uniformly over many dimensions. The result is exact either way. Blocks
are processed in multiple passes, so only a few copies of the vectors are on disk at a time.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.llm.links import (
    relabel_by_component,
    find_connected_components,
    reduce_to_star_edges,
)
from gleanmill.llm.salting import HotKeys
from gleanmill.llm.tasks import (
    Batches,
    as_lists,
    map_batches,
    map_groups,
    chunk_by_rows,
    split_leading,
)
from gleanmill.llm.vectors import (
    COSINE_TOLERANCE,
    as_matrix,
    normalize_rows,
    exact_cosines,
    sample_rows,
    select_vectors,
)
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, release

# Widens the pruning bounds by more than the rounding error of an angle.
_ANGLE_TOLERANCE = 1e-5
_ROW_BATCH_SIZE = 256
# A block is replicated to each lane, which is cheap when a lane is this many times its size.
_BLOCKS_PER_LANE = 8
# Caps the pivots at this multiple of sqrt(n_vectors); more would cost more than they save.
_PIVOTS_PER_ROOT = 4
_CANDIDATES_PER_PIVOT = 8
_JOIN_RESULT_SCHEMA = "id long, draw long, n_links long, partner long"
_BLOCK_SORT_COLUMNS = ["is_visitor", "home"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    block_rows: int = 4096,
    max_pivots: int = 4096,
    copies_per_pass: int = 3,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group vectors into connected components, linking pairs with cosine >= ``threshold``.

    Returns one row per input row: its integer id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether that is its own id).
    Pairs are never materialized: each task reduces them to counts and a spanning forest. One pass
    shuffles about ``copies_per_pass`` copies of the distinct vectors, plus at most one more for its
    last block. Pivots come from a sample of at most ``8 * max_pivots`` vectors and do not affect
    the result.

    A vector that is null, zero or has a null or non-finite element has no links. Neither does a
    row with a null id, which is kept. Short vectors are zero-padded. Rows with duplicate ids are
    each counted, and different vectors with the same smallest id share a component. Empty input
    gives empty output. Other columns are ignored, whatever their names.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    if min(block_rows, max_pivots, copies_per_pass) < 1:
        raise ValueError(
            "block_rows, max_pivots and copies_per_pass must be at least 1"
        )
    rows = select_vectors(vectors, id_col, vector_col)
    distinct = materialize(
        rows.dropna()
        .groupBy("vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    pivots = _choose_pivots(distinct, _max_link_angle(threshold), max_pivots, seed)
    assigned = materialize(
        _assign_nearest_pivot(distinct.withColumn("draw", F.xxhash64("vector")), pivots)
    )
    release(distinct)

    links = _run_similarity_join(
        assigned, pivots, threshold, block_rows, copies_per_pass
    )
    components = find_connected_components(
        links.selectExpr("id AS a", "partner AS b").dropna()
    )
    counts = links.groupBy("id", "draw").agg(F.sum("n_links").alias("n_others"))
    n_links = F.col("copies") - 1 + F.zeroifnull("n_others")
    groups = assigned.join(counts, ["id", "draw"], "left").select(
        "id", "vector", n_links.alias("n_links"), F.col("id").alias("group")
    )
    # Most vectors are singletons; omit them, as the left join below fills in their defaults.
    groups = relabel_by_component(groups, "group", components).filter(
        "n_links > 0 OR group != id"
    )
    groups = materialize(groups.drop("id"))
    release(assigned, links, components)
    component_id = F.coalesce("group", "id")
    joined = HotKeys(rows, "vector").join(rows, groups, "left")
    return joined.select(
        F.col("id").alias(id_col),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _max_link_angle(threshold: float) -> float:
    """Return the maximum angle between linked vectors."""
    return math.acos(threshold) + _ANGLE_TOLERANCE


class _VoronoiCells(NamedTuple):
    """Each cell's unit pivot, radius (maximum angle to an assigned vector) and district."""

    pivots: np.ndarray
    radii: np.ndarray
    districts: np.ndarray
    threshold: float

    def may_hold_partner(
        self, batch: pa.RecordBatch, numbers: np.ndarray
    ) -> np.ndarray:
        """Return a mask of which cells in ``numbers`` may contain a match for each vector.

        A match lies within the maximum link angle of the vector, within its own cell's radius,
        and no farther from its own pivot than from the vector's pivot.
        """
        angles = _angles_to_pivots(batch, self.pivots[numbers])
        home_angles = batch["angle"].to_numpy()[:, None]
        max_angle = _max_link_angle(self.threshold)
        return (angles <= home_angles + 2 * max_angle) & (
            angles <= self.radii[numbers] + max_angle
        )

    def to_enter(self, batch: pa.RecordBatch, numbers: np.ndarray) -> pa.ListArray:
        """Return each vector's home and probed districts, among those of the cells in ``numbers``.

        For any two districts, only one probes the other, so every pair is compared once. The parity
        of their index difference picks the direction, which balances the load.
        """
        districts, district_starts = np.unique(
            self.districts[numbers], return_index=True
        )
        is_near = np.logical_or.reduceat(
            self.may_hold_partner(batch, numbers), district_starts, axis=1
        )
        delta = districts - self.districts[batch["home"].to_numpy(), None]
        is_target = (delta == 0) | (is_near & ((delta > 0) == (delta % 2 == 0)))
        return as_lists(districts[np.nonzero(is_target)[1]], is_target.sum(axis=1))


def _angles_to_pivots(chunk: pa.RecordBatch, pivots: np.ndarray) -> np.ndarray:
    cosines = normalize_rows(as_matrix(chunk["vector"], pivots.shape[1])) @ pivots.T
    return np.arccos(np.clip(cosines, -1, 1))


def _choose_pivots(
    distinct: DataFrame, max_angle: float, max_pivots: int, seed: int
) -> np.ndarray:
    """Choose pivots from a sample by farthest-first traversal, until smaller cells stop helping.

    The first few pivots partition the space coarsely; all are sorted by the nearest of those.
    """
    n_vectors, n_dimensions = distinct.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    if not n_vectors:
        return np.empty((0, 0))
    pivot_limit = min(_PIVOTS_PER_ROOT * math.isqrt(n_vectors), max_pivots)
    sample = sample_rows(distinct, _CANDIDATES_PER_PIVOT * pivot_limit, seed)
    candidates = normalize_rows(as_matrix(sample["vector"], n_dimensions))
    chosen = [0]
    max_cosines = candidates @ candidates[0]
    while len(chosen) < pivot_limit and max_cosines.min() < math.cos(max_angle / 2):
        chosen.append(max_cosines.argmin())
        max_cosines = np.maximum(max_cosines, candidates @ candidates[chosen[-1]])
    pivots = candidates[chosen]
    regions = (pivots @ pivots[: math.isqrt(len(pivots))].T).argmax(axis=1)
    return pivots[np.argsort(regions, kind="stable")]


def _run_similarity_join(
    assigned: DataFrame,
    pivots: np.ndarray,
    threshold: float,
    block_rows: int,
    copies_per_pass: int,
) -> DataFrame:
    """Materialize link counts per vector, plus spanning edges as rows with a ``partner``."""
    if not len(pivots):
        return materialize(
            assigned.sparkSession.createDataFrame([], _JOIN_RESULT_SCHEMA)
        )
    radii = np.full(len(pivots), -np.inf)
    sizes = np.zeros(len(pivots), np.int64)
    for cell, radius, size in (
        assigned.groupBy("home").agg(F.max("angle"), F.count("*")).collect()
    ):
        radii[cell], sizes[cell] = radius, size
    # An average district fills half a block, so most do not need splitting.
    _, districts = np.unique(
        2 * (np.cumsum(sizes) - sizes) // block_rows, return_inverse=True
    )
    cells = _VoronoiCells(pivots, radii, districts.astype(np.int32), threshold)
    district_sizes = np.bincount(districts, sizes).astype(np.int64)

    results = []
    join_block = partial(_join_block, cells)
    for pass_df in _iter_join_passes(
        assigned, cells, district_sizes, block_rows, copies_per_pass
    ):
        new_links = map_groups(
            pass_df,
            ["district", "block", "lane"],
            join_block,
            _JOIN_RESULT_SCHEMA,
            _BLOCK_SORT_COLUMNS,
        )
        merged = union_by_name([*results, new_links]).groupBy("id", "draw", "partner")
        previous = results
        results = [materialize(merged.agg(F.sum("n_links").alias("n_links")))]
        release(*previous)
    return results[0]


def _iter_join_passes(
    assigned: DataFrame,
    cells: _VoronoiCells,
    sizes: np.ndarray,
    block_rows: int,
    copies_per_pass: int,
) -> Iterator[DataFrame]:
    """Yield each pass's vectors, one copy per target ``district``, ``block`` and ``lane``."""
    routed_counts = np.zeros(len(sizes), np.int64)
    all_cells = np.arange(len(cells.pivots))
    routes = _route_to_districts(assigned, cells, all_cells, [])
    for district, count in routes.groupBy("district").count().collect():
        routed_counts[district] = count

    # Lay the blocks out consecutively, each sized by the rows routed to its district.
    # A pass processes the blocks whose start offset falls in its range.
    n_blocks = -(-sizes // block_rows)
    n_lanes = -(-routed_counts // (block_rows * _BLOCKS_PER_LANE))
    ends = np.cumsum(n_blocks * routed_counts)
    pass_rows = copies_per_pass * int(sizes.sum())
    starts = ends - n_blocks * routed_counts
    first_pass = starts // pass_rows
    last_pass = (ends - routed_counts) // pass_rows
    block_start = _lookup_by_district(starts) + F.col("block") * _lookup_by_district(
        routed_counts
    )
    for pass_index in range(last_pass[sizes > 0].max() + 1):
        is_active = (first_pass <= pass_index) & (pass_index <= last_pass)
        routed = _route_to_districts(
            assigned,
            cells,
            np.flatnonzero(is_active[cells.districts]),
            assigned.columns,
        )
        replicated = _replicate_to_blocks(routed, n_blocks, n_lanes)
        yield replicated.filter(
            block_start.between(
                pass_index * pass_rows, (pass_index + 1) * pass_rows - 1
            )
        )


def _lookup_by_district(values: np.ndarray) -> Column:
    return F.lit(values)[F.col("district")]


def _replicate_to_blocks(
    routed: DataFrame, n_blocks: np.ndarray, n_lanes: np.ndarray
) -> DataFrame:
    """Replicate each routed vector to its blocks and lanes.

    In its home district, a vector is on the build side in all lanes of one block and probes the
    later blocks. In any other district it probes every block.
    """
    block_count = _lookup_by_district(n_blocks)
    lane_count = _lookup_by_district(n_lanes)
    build_block = F.when(
        F.col("district") == F.col("own_district"), F.pmod("draw", block_count)
    )
    probe_lane = F.when(
        F.col("is_visitor"), F.array(F.pmod(F.xxhash64("draw"), lane_count))
    )
    return (
        routed.withColumn(
            "block", F.explode(F.sequence(F.zeroifnull(build_block), block_count - 1))
        )
        .withColumn("is_visitor", ~F.col("block").eqNullSafe(build_block))
        .withColumn(
            "lane",
            F.explode(probe_lane.otherwise(F.sequence(F.lit(0), lane_count - 1))),
        )
        .drop("own_district")
    )


def _assign_nearest_pivot(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def find_nearest_pivots(batches: Batches) -> Iterator[list]:
        for chunk in chunk_by_rows(batches, _ROW_BATCH_SIZE):
            angles = _angles_to_pivots(chunk, pivots)
            yield [*chunk.columns, angles.argmin(axis=1), angles.min(axis=1)]

    return map_batches(
        vectors,
        find_nearest_pivots,
        f"{vectors.schema.toDDL()}, home int, angle double",
    )


def _route_to_districts(
    assigned: DataFrame, cells: _VoronoiCells, numbers: np.ndarray, columns: list[str]
) -> DataFrame:
    """Emit each vector's ``columns`` once per target ``district`` of the cells in ``numbers``."""

    def find_target_districts(batches: Batches) -> Iterator[list]:
        for chunk in chunk_by_rows(batches, _ROW_BATCH_SIZE):
            home_districts = cells.districts[chunk["home"].to_numpy()]
            yield [
                *chunk.select(columns).columns,
                home_districts,
                cells.to_enter(chunk, numbers),
            ]

    schema = assigned.selectExpr(
        *columns, "0 AS own_district", "array(0) AS district"
    ).schema
    routed = map_batches(assigned, find_target_districts, schema.toNullable().toDDL())
    return routed.withColumn("district", F.explode("district"))


def _near_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
    """Return the row indices in ``a`` and ``b`` and the dot product of pairs scoring >= ``least``."""
    products = a @ b.T
    a_indices, b_indices = np.divmod(np.flatnonzero(products >= least), len(b))
    return a_indices, b_indices, products[a_indices, b_indices]


def _join_block(cells: _VoronoiCells, block: Batches) -> Iterator[list]:
    """Stream a lane's probe vectors against the in-memory block; lane 0 also self-joins it."""
    build_rows, probe_batches = split_leading(block, "is_visitor")
    if not build_rows.num_rows:
        return
    threshold = cells.threshold
    n_dimensions = cells.pivots.shape[1]
    build_vectors = as_matrix(build_rows["vector"], n_dimensions)
    build_copies = build_rows["copies"].to_numpy()
    cell_ids, cell_starts = np.unique(build_rows["home"].to_numpy(), return_index=True)
    vectors_by_cell = np.split(normalize_rows(build_vectors), cell_starts[1:])
    build_link_counts = np.zeros(len(build_vectors), dtype=np.int64)
    probe_offset = len(build_vectors)
    if build_rows["lane"][0].as_py() == 0:
        probe_batches = itertools.chain([build_rows], probe_batches)
        probe_offset = 0
    # Build rows known to be connected share a component root, so no link is emitted twice.
    roots = build_rows["id"].to_numpy().copy()
    for chunk in chunk_by_rows(probe_batches, _ROW_BATCH_SIZE):
        probe_vectors = as_matrix(chunk["vector"], n_dimensions)
        must_compare = cells.may_hold_partner(chunk, cell_ids)
        normalized = normalize_rows(probe_vectors)
        candidates = []
        # In the self-join, compare each build row only with the rows before it.
        must_compare &= cell_starts < probe_offset + len(probe_vectors)
        for cell in np.flatnonzero(must_compare.any(axis=0)):
            probe_indices = np.flatnonzero(must_compare[:, cell])
            a, b, cosines = _near_pairs(
                normalized[probe_indices],
                vectors_by_cell[cell],
                threshold - COSINE_TOLERANCE,
            )
            candidates.append((probe_indices[a], cell_starts[cell] + b, cosines))
        chunk_offset = probe_offset
        probe_offset = probe_offset + len(probe_vectors)
        if not candidates:
            continue
        a, b, cosines = map(np.concatenate, zip(*candidates))
        is_link = b < a + chunk_offset
        if (is_borderline := cosines < threshold + COSINE_TOLERANCE).any():
            is_link[is_borderline] &= (
                exact_cosines(
                    probe_vectors, build_vectors, a[is_borderline], b[is_borderline]
                )
                >= threshold
            )
        if is_link.any():
            a, b = a[is_link], b[is_link]
            np.add.at(build_link_counts, b, chunk["copies"].to_numpy()[a])
            yield _link_counts(chunk, np.bincount(a, build_copies[b]).astype(np.int64))
            ids, neighbors = reduce_to_star_edges(chunk["id"].to_numpy()[a], roots[b])
            is_merged = np.isin(roots, neighbors)
            roots[is_merged] = ids[np.searchsorted(neighbors, roots[is_merged])]
            yield [ids, [None] * len(ids), [None] * len(ids), neighbors]
    yield _link_counts(build_rows, build_link_counts)


def _link_counts(rows: pa.RecordBatch, counts: np.ndarray) -> list:
    linked = np.flatnonzero(counts)
    return [
        *rows.select(["id", "draw"]).take(linked).columns,
        counts[linked],
        [None] * len(linked),
    ]
