"""Reusable DataFrame transformations that are independent of any particular table."""

from gleanmill.operators.agreement import Comparison, agreement_buckets, count_patterns
from gleanmill.operators.anonymity import coarsen
from gleanmill.operators.assignment import assign_greedily
from gleanmill.operators.baskets import item_pairs
from gleanmill.operators.changes import (
    apply_changes,
    build_history,
    merge_changes,
    reconcile,
)
from gleanmill.operators.components import connected_components, link_records
from gleanmill.operators.conforming import Field, conform
from gleanmill.operators.contrasts import explain_changes
from gleanmill.operators.cycles import strong_components
from gleanmill.operators.dedup import deduplicate, merge_fields
from gleanmill.operators.dependencies import find_dependencies
from gleanmill.operators.dimensions import update_dimension, update_versions
from gleanmill.operators.discovery import discover_fields
from gleanmill.operators.distributions import (
    classify_by_share,
    distribution_shift,
    exact_quantiles,
    find_outliers,
    score_by_rank,
)
from gleanmill.operators.engagement import (
    funnel,
    monthly_bridge,
    rolling_distinct,
    transitions,
    weekly_retention,
)
from gleanmill.operators.entities import resolve_new_records, revise_entities
from gleanmill.operators.flatten import flatten_records
from gleanmill.operators.fulltext import index_terms, rank_matches
from gleanmill.operators.fusion import fuse_claims
from gleanmill.operators.hierarchy import find_roots, sum_subtrees
from gleanmill.operators.inclusion import find_inclusions
from gleanmill.operators.joins import Lookup, asof_join, enrich, join_groups
from gleanmill.operators.matching import match_records
from gleanmill.operators.ordered import OrderedGroups
from gleanmill.operators.pagerank import page_rank
from gleanmill.operators.pages import extract_pages, extract_table_rows
from gleanmill.operators.parsing import parse_records
from gleanmill.operators.polling import share_polls
from gleanmill.operators.price_indexes import price_index
from gleanmill.operators.profiling import key_overlap, profile, text_patterns
from gleanmill.operators.sampling import sample_per_group
from gleanmill.operators.segments import steady_segments
from gleanmill.operators.sequences import frequent_paths, place_in_sessions
from gleanmill.operators.sketches import frequent_values
from gleanmill.operators.summaries import correlate, pivot_table, summarize, top_n
from gleanmill.operators.survival import survival_curve
from gleanmill.operators.sweeps import allocate_in_order, concurrency
from gleanmill.operators.timeseries import (
    find_gaps,
    resample,
    sessionize,
    trend,
    window_metrics,
)
from gleanmill.operators.union import union_sources
from gleanmill.operators.validation import (
    AllReferenced,
    ForeignKey,
    Predicate,
    Unique,
    enforce,
    not_null,
    set_aside,
    validate,
)

__all__ = [
    "AllReferenced",
    "Comparison",
    "Field",
    "ForeignKey",
    "Lookup",
    "OrderedGroups",
    "Predicate",
    "Unique",
    "agreement_buckets",
    "allocate_in_order",
    "apply_changes",
    "asof_join",
    "assign_greedily",
    "build_history",
    "classify_by_share",
    "coarsen",
    "concurrency",
    "conform",
    "connected_components",
    "correlate",
    "count_patterns",
    "deduplicate",
    "discover_fields",
    "distribution_shift",
    "enforce",
    "enrich",
    "exact_quantiles",
    "explain_changes",
    "extract_pages",
    "extract_table_rows",
    "find_dependencies",
    "find_gaps",
    "find_inclusions",
    "find_outliers",
    "find_roots",
    "flatten_records",
    "frequent_paths",
    "frequent_values",
    "funnel",
    "fuse_claims",
    "index_terms",
    "item_pairs",
    "join_groups",
    "key_overlap",
    "link_records",
    "match_records",
    "merge_changes",
    "merge_fields",
    "monthly_bridge",
    "not_null",
    "page_rank",
    "parse_records",
    "pivot_table",
    "place_in_sessions",
    "price_index",
    "profile",
    "rank_matches",
    "reconcile",
    "resample",
    "resolve_new_records",
    "revise_entities",
    "rolling_distinct",
    "sample_per_group",
    "score_by_rank",
    "sessionize",
    "set_aside",
    "share_polls",
    "steady_segments",
    "strong_components",
    "sum_subtrees",
    "summarize",
    "survival_curve",
    "text_patterns",
    "top_n",
    "transitions",
    "trend",
    "union_sources",
    "update_dimension",
    "update_versions",
    "validate",
    "weekly_retention",
    "window_metrics",
]
