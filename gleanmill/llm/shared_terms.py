"""Factor the term sets that queries share into a graph of partial sums, each computed once.

A query's score is a sum over its terms, so the terms that several queries have in common are a
common subexpression. Such a set gets an accumulator, which holds its partial score for every
document in a block. Larger sets and the queries then sum accumulators instead of postings.
"""

import heapq
import itertools
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from gleanmill.llm.tasks import concat_ranges

# Cost of adding an accumulator, relative to scattering the postings of a term in every document.
ACCUMULATOR_COST = 0.05


class SharingGraph(NamedTuple):
    """An edge list in which ``operands[i]`` is added to the accumulator ``targets[i]``.

    Accumulators are numbered with the shared sets first and the queries last. An operand below
    ``n_terms`` is a term, and any other is the accumulator ``operand - n_terms``. Targets are
    sorted ascending, and each depends only on earlier accumulators.
    """

    n_terms: int
    targets: np.ndarray
    operands: np.ndarray

    def add_up(
        self,
        n_postings: np.ndarray,
        doc_indices: np.ndarray,
        values: np.ndarray,
        n_docs: int,
    ) -> np.ndarray:
        """Compute all accumulators from the terms' concatenated postings (documents and values)."""
        sums = np.zeros((self.targets[-1] + 1, n_docs), dtype=np.int64)
        is_term = self.operands < self.n_terms
        terms = self.operands[is_term]
        postings = concat_ranges(
            (np.cumsum(n_postings) - n_postings)[terms], n_postings[terms]
        )
        flat_indices = (
            np.repeat(self.targets[is_term] * n_docs, n_postings[terms])
            + doc_indices[postings]
        )
        np.add.at(sums.ravel(), flat_indices, values[postings])
        for target, operand in zip(self.targets[~is_term], self.operands[~is_term]):
            sums[target] += sums[operand - self.n_terms]
        return sums


def mine_shared_sets(
    queries: Sequence[Iterable[int]], doc_fractions: Sequence[float]
) -> SharingGraph:
    """Build the sharing graph for queries given as term ids.

    ``doc_fractions`` is the fraction of documents that contain each term. The operand with the
    highest total cost is greedily paired with the co-occurring operand that saves the most. If it
    reduces the cost, all operands common to the queries that use both become one shared set, which
    is then an operand itself.
    """
    costs = list(doc_fractions)
    queries_by_operand = defaultdict(set)
    for query, terms in enumerate(queries):
        for term in terms:
            queries_by_operand[term].add(query)
    exclusive_terms = [
        {term for term in terms if len(queries_by_operand[term]) == 1}
        for terms in queries
    ]
    common_operands = [
        set(terms) - exclusive for terms, exclusive in zip(queries, exclusive_terms)
    ]

    def estimate_savings(members: set[int], n_queries: int) -> float:
        return (n_queries - 1) * sum(
            costs[member] for member in members
        ) - n_queries * ACCUMULATOR_COST

    def make_heap_entry(operand: int) -> tuple[float, int]:
        return -len(queries_by_operand[operand]) * costs[operand], operand

    shared_sets = []
    heap = sorted(map(make_heap_entry, queries_by_operand))
    while heap:
        _, seed = heapq.heappop(heap)
        if len(queries_by_operand[seed]) < 2:
            continue
        cooccurrences = Counter(
            itertools.chain.from_iterable(
                common_operands[query_id] for query_id in queries_by_operand[seed]
            )
        )
        _, best_operand = max(
            (estimate_savings({seed, other}, n), other)
            for other, n in cooccurrences.items()
        )
        matching_queries = queries_by_operand[seed] & queries_by_operand[best_operand]
        members = set.intersection(
            *(common_operands[query_id] for query_id in matching_queries)
        )
        if estimate_savings(members, len(matching_queries)) <= 0:
            continue
        shared_operand = len(costs)
        shared_sets.append(members)
        costs.append(ACCUMULATOR_COST)
        queries_by_operand[shared_operand] = matching_queries
        for member in members:
            queries_by_operand[member] -= matching_queries
        for query_id in matching_queries:
            common_operands[query_id] = common_operands[query_id] - members | {
                shared_operand
            }
        for operand in (seed, shared_operand):
            heapq.heappush(heap, make_heap_entry(operand))

    operand_sets = [*shared_sets, *map(set.union, common_operands, exclusive_terms)]
    edges = [
        (target, member)
        for target, members in enumerate(operand_sets)
        for member in sorted(members)
    ]
    return SharingGraph(len(doc_fractions), *np.array(edges, dtype=np.int64).T)
