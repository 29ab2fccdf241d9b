"""Near-duplicate text detection with MinHash LSH.

1. Texts with identical shingle sets are deduplicated first, so exact copies add no further cost.
2. Each set is sketched with one-permutation hashing and assigned to one bucket per band.
3. Each bucket pairs its most central member, the hub, with every other member. This gives one
   candidate per member instead of all pairs. Candidates are verified on their full shingle sets.
4. Step 3 misses members that are similar to each other but not to the hub. Buckets that still span
   multiple groups are therefore resolved exactly: an upper bound on similarity prunes most members
   in linear time, and the rest are compared in blocks of bounded size.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanmill.functions.columns import evaluate_once, quoted
from gleanmill.llm.links import (
    relabel_by_component,
    find_connected_components,
    reduce_to_star_edges,
)
from gleanmill.llm.salting import HotKeys
from gleanmill.llm.shingles import (
    ShingleSets,
    band_keys,
    one_permutation_sketches,
    count_shared_shingles,
    build_shingle_sets,
)
from gleanmill.llm.tasks import Batches, as_lists, map_groups, map_texts
from gleanmill.llm.words import sanitize_text
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, release

# Acceptable false-negative rate: the chance that a pair exactly at the threshold shares no bucket.
MISS_PROBABILITY = 1e-4
# Minimum size a set counts as when sizing blocks. This also bounds the number of sets per block.
_MIN_SET_LOAD = 1024
# Set sizes within one size bin (the "shelf" column) differ by less than this factor.
_SIZE_BIN_RATIO = 1.05


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_bins: int = 256,
    block_shingles: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group texts into connected components of pairs with Jaccard similarity >= ``threshold``.

    Returns one row per input row: its integer id, ``n_shingles``, ``component_id`` (the smallest id
    in its group) and ``kept`` (whether the row has that id). Texts that are null or have no words
    never match. Rows with a null id never match and are kept. Rows with duplicate ids are all
    returned; if their texts differ, the maximum text determines the id's edges. Empty input returns
    no rows. Other columns are ignored, regardless of name.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("need 0 < threshold <= 1, and at least one word per shingle")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        quoted(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )

    sketch_fn = partial(
        _sketch_chunk, shingle_words, n_bins, choose_band_width(threshold, n_bins)
    )
    sketches = materialize(
        map_texts(
            texts,
            sketch_fn,
            "id long, n_shingles long, digest binary, buckets array<long>",
        )
    )
    is_matchable = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    distinct_sketches = materialize(
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("buckets").alias("buckets"))
    )

    members = distinct_sketches.select("id", F.explode("buckets").alias("bucket"))
    hot_buckets = HotKeys(members, "bucket")
    hub_pairs = _assign_bucket_hubs(members, hot_buckets)
    sets = _build_candidate_shingles(texts, hub_pairs, shingle_words)
    hub_components = find_connected_components(
        _verify_hub_edges(hub_pairs, sets, ratio)
    )
    candidates = _find_unresolved_candidates(
        hub_pairs, hot_buckets, hub_components, sets
    )
    merged_components = find_connected_components(
        _find_cross_group_edges(candidates, sets, ratio, block_shingles)
    )

    groups = distinct_sketches.select("digest", F.col("id").alias("group"))
    groups = materialize(
        relabel_by_component(
            relabel_by_component(groups, "group", hub_components),
            "group",
            merged_components,
        )
    )
    release(
        distinct_sketches,
        hub_pairs,
        sets,
        candidates,
        hub_components,
        merged_components,
    )
    component = F.when(is_matchable, F.col("group")).otherwise(F.col("id"))
    grouped = HotKeys(sketches, "digest").join(sketches, groups, "left")
    return grouped.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, groups: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``find_near_duplicate_groups``, with all columns.

    Identical rows are deduplicated. Empty input returns no rows.
    """
    duplicate_ids = groups.filter(~F.col("kept")).select(quoted(id_col).alias("id"))
    keyed = docs.select(
        quoted(id_col).cast("long").alias("id"), F.struct("*").alias("row")
    )
    return (
        keyed.join(duplicate_ids, "id", "left_anti")
        .withColumn("fingerprint", F.xxhash64(F.col("row").cast("string")))
        .dropDuplicates(["id", "fingerprint"])
        .select("row.*")
    )


def choose_band_width(threshold: float, n_bins: int) -> int:
    """Return the largest band width that meets ``MISS_PROBABILITY``, minimizing false positives."""
    widths = range(1, n_bins + 1)
    valid_widths = [
        w for w in widths if (1 - threshold**w) ** (n_bins // w) <= MISS_PROBABILITY
    ]
    return max(valid_widths, default=1)


def _is_similar(overlap, size_a, size_b, ratio: Fraction):
    """Check Jaccard similarity >= ``ratio`` with integer arithmetic, on columns or arrays."""
    return overlap * ratio.denominator >= (size_a - overlap + size_b) * ratio.numerator


def _sketch_chunk(
    n_words: int, n_bins: int, band_width: int, chunk: pa.RecordBatch
) -> list:
    sets = build_shingle_sets(chunk["text"], n_words)
    keys = band_keys(one_permutation_sketches(sets, n_bins), band_width)
    buckets = as_lists(keys.ravel().view(np.int64), np.full(len(keys), keys.shape[1]))
    return [chunk["id"], sets.sizes, sets.digests(), buckets]


def _assign_bucket_hubs(members: DataFrame, hot_buckets: HotKeys) -> DataFrame:
    """Pair each non-hub ``id`` in a ``bucket`` with that bucket's ``hub``.

    The hub is the member with the most bucket collisions across all bands. Among edited copies, it
    is the one closest to the original, so it yields the most verified edges, in every band.
    """
    bucket_sizes = materialize(members.groupBy("bucket").count().filter("count > 1"))
    n_collisions = F.sum("count").over(Window.partitionBy("id")).alias("n_mates")
    colliding = materialize(
        hot_buckets.join(members, bucket_sizes).select("bucket", "id", n_collisions)
    )
    hub_id = F.min_by("id", F.struct(-F.col("n_mates"), "id"))
    hubs = materialize(colliding.groupBy("bucket").agg(hub_id.alias("hub")))
    hub_pairs = materialize(
        hot_buckets.join(colliding.drop("n_mates"), hubs).filter("id != hub")
    )
    release(bucket_sizes, colliding, hubs)
    return hub_pairs


def _build_candidate_shingles(
    texts: DataFrame, hub_pairs: DataFrame, n_words: int
) -> DataFrame:
    """Compute ``shingles`` only for ids that share a bucket."""

    def shingle_chunk(chunk: pa.RecordBatch) -> list:
        sets = build_shingle_sets(chunk["text"], n_words)
        return [
            chunk["id"],
            sets.sizes,
            as_lists(sets.hashes.view(np.int64), sets.sizes),
        ]

    candidate_ids = hub_pairs.select(
        F.explode(F.array("hub", "id")).alias("id")
    ).distinct()
    candidate_texts = (
        texts.join(candidate_ids, "id", "left_semi")
        .groupBy("id")
        .agg(F.max("text").alias("text"))
    )
    return materialize(
        map_texts(
            candidate_texts, shingle_chunk, "id long, size long, shingles array<long>"
        )
    )


def _verify_hub_edges(
    hub_pairs: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    candidates = hub_pairs.select("hub", "id").distinct().join(sets, "id")
    return (
        HotKeys(hub_pairs, "hub")
        .join(candidates, sets.toDF("hub", "hub_size", "hub_shingles"))
        .withColumn("shared", evaluate_once(overlap))
        .filter(_is_similar(F.col("shared"), F.col("size"), F.col("hub_size"), ratio))
        .select(F.col("hub").alias("a"), F.col("id").alias("b"))
    )


def _find_unresolved_candidates(
    hub_pairs: DataFrame,
    hot_buckets: HotKeys,
    hub_components: DataFrame,
    sets: DataFrame,
) -> DataFrame:
    """Find ids that share a bucket with another ``group``, with their ``area`` and set ``size``.

    ``area`` is a blocking key: the id of the largest group in an unresolved bucket. It merges the
    buckets that one cluster of copies occupies across bands, so they are compared only once.
    ``n_private`` counts the shingles that occur in no other candidate's set.
    """
    members = hub_pairs.select("bucket", "id", F.col("id").alias("group"))
    members = materialize(relabel_by_component(members, "group", hub_components))
    largest_group = F.min_by("group", F.struct(-F.col("count"), "group"))
    unresolved_buckets = materialize(
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(largest_group.alias("area"), F.count("*").alias("n_groups"))
        .filter("n_groups > 1")
    )
    unresolved_members = materialize(
        hot_buckets.join(members, unresolved_buckets)
        .select("area", "group", "id")
        .distinct()
    )
    candidate_sets = sets.join(unresolved_members, "id", "left_semi")
    singleton_shingles = (
        candidate_sets.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("n_holders"))
        .filter("n_holders = 1")
    )
    set_stats = (
        union_by_name([candidate_sets.select("id", "size"), singleton_shingles])
        .groupBy("id")
        .agg(F.max("size").alias("size"), F.count("shingle").alias("n_private"))
    )
    candidates = materialize(unresolved_members.join(set_stats, "id"))
    release(members, unresolved_buckets, unresolved_members)
    return candidates


def _find_cross_group_edges(
    candidates: DataFrame, sets: DataFrame, ratio: Fraction, block_shingles: int
) -> DataFrame:
    """Find edges that connect the same groups as an all-pairs comparison within each ``area``.

    Every cross-group pair has a member outside the area's own group, which acts as the probe. Sets
    are binned by size (``shelf``), and a probe checks only bins where a set could meet the
    threshold by containing all of the probe's non-singleton shingles. This prunes every bin for a
    text that only shares a passage, or for a heavily edited copy. The remaining probes are then
    compared with each bin's sets, block by block.
    """

    def get_size_bin(size: Column) -> Column:
        return F.floor(F.log(_SIZE_BIN_RATIO, F.greatest(size, F.lit(1))))

    size = F.col("size")
    group = F.col("group")
    bin_keys = ["area", "shelf"]
    max_overlap = size - F.col("n_private")
    min_match_size = F.floor(size * ratio.numerator / ratio.denominator)
    max_match_size = F.floor(max_overlap * ratio.denominator / ratio.numerator) - F.col(
        "n_private"
    )
    probe_bins = F.sequence(get_size_bin(min_match_size), get_size_bin(max_match_size))
    n_blocks = F.ceil(F.sum(F.greatest(size, F.lit(_MIN_SET_LOAD))) / block_shingles)

    binned = candidates.withColumn("shelf", get_size_bin(size))
    hot_areas = HotKeys(candidates, "area")
    bin_stats = materialize(
        binned.groupBy(*bin_keys).agg(
            F.min(size).alias("least"),
            F.when(F.min(group) == F.max(group), F.min(group)).alias("sole_group"),
            n_blocks.alias("n_held"),
        )
    )
    probes = materialize(
        candidates.filter("group != area")
        .filter(_is_similar(max_overlap, max_overlap, size, ratio))
        .withColumn("shelf", F.explode(probe_bins))
        .transform(hot_areas.join, bin_stats, also_on=["shelf"])
        .filter(
            (F.col("least") <= max_match_size) & ~group.eqNullSafe(F.col("sole_group"))
        )
    )
    grid_sizes = materialize(
        probes.groupBy(*bin_keys, "n_held").agg(n_blocks.alias("n_visiting"))
    )
    release(bin_stats)

    def assign_blocks(count_col: str, is_partitioned_side: Column) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("id"), count_col))
        all_blocks = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.explode(
            F.when(is_partitioned_side, hashed_block).otherwise(all_blocks)
        )

    sides = [
        side.select(*bin_keys, "group", "id", F.lit(side is probes).alias("is_visitor"))
        for side in (probes, binned)
    ]
    cells = (
        union_by_name(sides)
        .transform(hot_areas.join, grid_sizes, also_on=["shelf"])
        .join(sets, "id")
        .withColumn("row", assign_blocks("n_visiting", F.col("is_visitor")))
        .withColumn("column", assign_blocks("n_held", ~F.col("is_visitor")))
    )
    return map_groups(
        cells,
        [*bin_keys, "row", "column"],
        partial(_find_cell_edges, ratio),
        "a long, b long",
    )


def _find_cell_edges(
    ratio: Fraction, cell: Batches
) -> list[tuple[np.ndarray, np.ndarray]]:
    rows = pa.concat_batches(list(cell))
    is_probe, group, size = (
        np.asarray(rows[name]) for name in ("is_visitor", "group", "size")
    )
    left = np.flatnonzero(is_probe)
    right = np.flatnonzero(~is_probe)
    overlap = count_shared_shingles(
        ShingleSets(rows["shingles"].flatten().to_numpy(), size), is_probe
    )
    a, b = np.nonzero(_is_similar(overlap, size[left, None], size[right], ratio))
    return [reduce_to_star_edges(group[left[a]], group[right[b]])]
