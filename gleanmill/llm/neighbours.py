"""Approximate nearest neighbour search using shifted space-filling curves.

Rows and queries are ranked together along several Hilbert curves with a range-partitioned sort.
Each query is compared with the rows in a window around its position on each curve. The top
candidates from all windows are merged and reranked by exact cosine similarity.

The window size is calibrated by running a brute-force search for a bounded sample of queries and
choosing the smallest window that meets the target recall. Clustered vectors need a narrow window;
vectors spread evenly over many dimensions need a wide one, which saves little over brute force.
"""

import itertools
import logging
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanmill.llm.hilbert import HilbertCurve, fit_curves
from gleanmill.llm.prefix_sums import with_prefix_sum
from gleanmill.llm.tasks import (
    Batches,
    as_lists,
    map_batches,
    map_groups,
    list_element_positions,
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

logger = logging.getLogger(__name__)

# Each curve shuffles a copy of the vectors, so limit how many curves are searched at once.
_CURVES_PER_PASS = 4
_QUERY_BATCH_SIZE = 512
_ROW_BATCH_SIZE = 8192
_MATCH_SCHEMA = "query_id long, id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.95,
    n_curves: int = 16,
    tile_rows: int = 16,
    n_fit_rows: int = 4096,
    n_probes: int = 256,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's approximate top ``k`` rows by cosine similarity, excluding its own id.

    All rows are indexed. Curve scales are fitted on at most ``n_fit_rows`` rows, and the window is
    calibrated on at most ``n_probes`` queries. The window is rounded up to whole tiles, each a
    quarter of the window width with a minimum of ``tile_rows`` rows.

    Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), the row's integer id, the
    exact ``score``, and ``probe_recall``, the recall measured against brute force. Rows and queries
    are skipped if their id is null, or their vector is null, zero or has a null or non-finite
    component. Short vectors are zero-padded. Ids are deduplicated, keeping the greatest vector. If
    either input is empty, so is the result. Other columns are ignored and cannot cause name
    collisions.
    """
    if k < 1 or not 0 < target_recall <= 1:
        raise ValueError("need k >= 1 and 0 < target_recall <= 1")
    rows, query_rows = (
        select_vectors(df, id_col, vector_col)
        .dropna()
        .groupBy("id")
        .agg(F.max("vector"))
        for df in (vectors, queries)
    )
    # Among identical vectors only the smallest ids can win a tie. Keep k + 1, as one of them may
    # be the query's own id.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    rows = (
        rows.toDF("id", "vector")
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
    )
    points = materialize(
        rows.select("id", "vector", F.lit(False).alias("is_query")).union(
            query_rows.select("*", F.lit(True))
        )
    )
    n_points, n_queries, n_dimensions = points.agg(
        F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))
    ).first()
    if not 0 < n_queries < n_points:
        matches = vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA)
        recall = 1.0
    else:
        sample = sample_rows(points.filter("NOT is_query"), n_fit_rows, seed)
        curves = fit_curves(
            normalize_rows(as_matrix(sample["vector"], n_dimensions)), n_curves, seed
        )
        index = _rank_along_curves(curves, points, n_dimensions)
        search = _Search(k, n_dimensions)
        probes = sample_rows(index.filter("is_query"), n_probes, seed)
        window, recall = _calibrate_window(
            search, index, probes, target_recall, tile_rows
        )
        logger.info(
            "a window of %d rows to each side gives a recall of %.3f",
            window.reach,
            recall,
        )
        n_copies = n_points + n_queries * (2 * window.reach // window.tile_rows)
        matches = _search_in_passes(
            search, index, n_curves, window, n_turns=n_copies // n_points
        )
        release(index)
    release(points)
    return _best(matches, k).select(
        "query_id",
        "rank",
        F.col("id").alias(id_col),
        "score",
        F.lit(recall).alias("probe_recall"),
    )


def _rank_along_curves(
    curves: Sequence[HilbertCurve], points: DataFrame, n_dimensions: int
) -> DataFrame:
    """Add ``places``: the number of non-query rows preceding the point on each curve."""

    def compute_curve_keys(batches: Batches) -> Iterator[list]:
        for batch in batches:
            unit_vectors = normalize_rows(as_matrix(batch["vector"], n_dimensions))
            keys = np.stack([curve.keys(unit_vectors) for curve in curves], axis=1)
            key_lists = as_lists(keys.ravel(), np.full(len(keys), len(curves)))
            yield [batch["id"], batch["is_query"], key_lists]

    curve_keys = materialize(
        map_batches(
            points, compute_curve_keys, "id long, is_query boolean, keys array<long>"
        )
    )
    exploded = curve_keys.select(
        "id", "is_query", F.posexplode("keys").alias("curve", "key")
    )
    is_row = (~F.col("is_query")).cast("int")
    ranked = with_prefix_sum(
        exploded, "place", is_row, ["curve"], ["key", "id", "is_query"]
    )
    positions = ranked.groupBy("id", "is_query").agg(
        F.sort_array(F.collect_list(F.struct("curve", "place")))["place"].alias(
            "places"
        )
    )
    index = materialize(points.join(positions, ["id", "is_query"]))
    release(curve_keys)
    return index


def _best(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query. Spark also applies the limit pre-shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = matches.withColumn("rank", F.dense_rank().over(rank_window))
    return ranked.filter(F.col("rank") <= k).distinct()


class _SearchWindow(NamedTuple):
    reach: int
    tile_rows: int


def _calibrate_window(
    search: "_Search",
    index: DataFrame,
    probes: pa.RecordBatch,
    target_recall: float,
    tile_rows: int,
) -> tuple[_SearchWindow, float]:
    """Return the smallest window meeting ``target_recall`` on the probes, and its actual recall."""
    schema = f"{_MATCH_SCHEMA}, query_places array<long>, places array<long>"
    candidates = map_batches(
        index.filter("NOT is_query"), partial(search.in_all, probes), schema
    )
    pairs = np.array(
        _best(candidates, search.k).select("query_places", "places").collect()
    )
    if not len(pairs):
        return _SearchWindow(0, tile_rows), 1.0
    query_pos, row_pos = pairs[:, 0], pairs[:, 1]
    radius = int(
        np.quantile(
            np.abs(query_pos - row_pos).min(axis=1), target_recall, method="higher"
        )
    )
    radius = max(radius, search.k + 1)
    tile_rows = max(tile_rows, min(radius // 2, _ROW_BATCH_SIZE))
    first, tile, last = (
        pos // tile_rows for pos in (query_pos - radius, row_pos, query_pos + radius)
    )
    is_found = ((first <= tile) & (tile <= last)).any(axis=1)
    return _SearchWindow(radius, tile_rows), float(is_found.mean())


def _search_in_passes(
    search: "_Search",
    index: DataFrame,
    n_curves: int,
    window: _SearchWindow,
    n_turns: int,
) -> DataFrame:
    """Search all curves in multiple passes, keeping a running top k per query.

    A wide window replicates each query to many tiles. The tiles are then processed in ``n_turns``
    rounds, so that each pass still shuffles only one or two copies of the index per curve.
    """
    top_k = []
    for first_curve, round_idx in itertools.product(
        range(0, n_curves, _CURVES_PER_PASS), range(n_turns)
    ):
        tiled = _assign_tiles(index, first_curve, window).filter(
            F.col("tile") % n_turns == round_idx
        )
        matches = map_groups(
            tiled, ["curve", "tile"], search.in_tile, _MATCH_SCHEMA, ["is_query"]
        )
        merged = materialize(
            _best(union_by_name([*top_k, matches]), search.k).drop("rank")
        )
        release(*top_k)
        top_k = [merged]
    return union_by_name(top_k)


def _assign_tiles(
    index: DataFrame, first_curve: int, window: _SearchWindow
) -> DataFrame:
    """For each curve in a pass, assign a row to one tile and a query to all tiles in its window."""

    def tile_at(offset: Column) -> Column:
        position = F.greatest(F.col("place") + offset, F.lit(0))
        return F.call_function("div", position, F.lit(window.tile_rows))

    radius = F.when(F.col("is_query"), window.reach).otherwise(0)
    positions = F.slice("places", first_curve + 1, _CURVES_PER_PASS)
    return (
        index.select(
            "id", "is_query", "vector", F.posexplode(positions).alias("curve", "place")
        )
        .withColumn("tile", F.explode(F.sequence(tile_at(-radius), tile_at(radius))))
        .drop("place")
    )


class _Search(NamedTuple):
    """Executor-side search logic.

    The whole class is serialized with each task, so it may only depend on this subpackage.
    """

    k: int
    n_dimensions: int

    def in_all(self, probes: pa.RecordBatch, batches: Batches) -> Iterator[list]:
        for rows in chunk_by_rows(batches, _ROW_BATCH_SIZE):
            query_idx, row_idx, scores = self._nearest(probes, rows)
            pairs = (probes.take(query_idx), rows.take(row_idx))
            yield [
                *(batch["id"] for batch in pairs),
                scores,
                *(batch["places"] for batch in pairs),
            ]

    def in_tile(self, tile: Batches) -> Iterator[list]:
        rows, query_batches = split_leading(tile, "is_query")
        for queries in (
            chunk_by_rows(query_batches, _QUERY_BATCH_SIZE) if rows.num_rows else ()
        ):
            query_idx, row_idx, scores = self._nearest(queries, rows)
            yield [queries["id"].take(query_idx), rows["id"].take(row_idx), scores]

    def _nearest(
        self, queries: pa.RecordBatch, rows: pa.RecordBatch
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, row indices and exact cosines for each query's top ``k`` rows."""
        query_matrix, row_matrix = (
            as_matrix(batch["vector"], self.n_dimensions) for batch in (queries, rows)
        )
        ids = rows["id"].to_numpy()
        cosines = normalize_rows(query_matrix) @ normalize_rows(row_matrix).T
        cosines[queries["id"].to_numpy()[:, None] == ids] = -np.inf
        kth = max(len(ids) - self.k, 0)
        query_idx, row_idx = np.nonzero(
            cosines > np.partition(cosines, kth)[:, [kth]] - COSINE_TOLERANCE
        )
        scores = exact_cosines(query_matrix, row_matrix, query_idx, row_idx)
        top_k = np.lexsort((ids[row_idx], -scores, query_idx))[
            list_element_positions(np.bincount(query_idx)) < self.k
        ]
        return query_idx[top_k], row_idx[top_k], scores[top_k]
