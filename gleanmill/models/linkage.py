"""Unsupervised estimation of per-field match weights for probabilistic record linkage.

Pairs are a mixture of matches and non-matches, with field agreements independent within each class
(Fellegi and Sunter, 1969). The model depends only on a pair's agreement pattern, so it is fitted to
pattern counts. There are at most ``3 ** n`` patterns for ``n`` fields.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from gleanmill.operators.agreement import AgreementPattern


class MatchWeights(NamedTuple):
    """The match prior ``p`` and field agreement rates in matches (``m``) and non-matches (``u``)."""

    p: float
    m: tuple[float, ...]
    u: tuple[float, ...]

    def ratio(self, pattern: AgreementPattern) -> float:
        """Return the pattern's match to non-match likelihood ratio, ignoring missing fields."""
        return math.prod(
            m / u if agrees else (1 - m) / (1 - u)
            for agrees, m, u in zip(pattern, self.m, self.u)
            if agrees is not None
        )

    def weight(self, pattern: AgreementPattern) -> float:
        """Return the pattern's match weight: its log-likelihood ratio in bits."""
        return math.log2(self.ratio(pattern))

    def probability(self, pattern: AgreementPattern) -> float:
        """Return the posterior probability that a pair with this pattern is a match."""
        weighted_ratio = self.p * self.ratio(pattern)
        return weighted_ratio / (weighted_ratio + 1 - self.p)


def fit_match_weights(
    counts: Mapping[AgreementPattern, int],
    initial_weights: MatchWeights,
    n_iterations: int,
) -> MatchWeights:
    """Fit weights by expectation-maximisation, or return ``initial_weights`` if there are no pairs.

    Laplace smoothing adds one agreeing and one disagreeing pair per field to each class, so no
    single field can force the match probability to 0 or 1.
    """

    def estimate_agreement_rates(
        pair_counts: Mapping[AgreementPattern, float],
    ) -> tuple[float, ...]:
        def count_pairs(field: int, *outcomes: bool) -> float:
            return math.fsum(
                n for pattern, n in pair_counts.items() if pattern[field] in outcomes
            )

        fields = range(len(initial_weights.m))
        return tuple(
            (1 + count_pairs(i, True)) / (2 + count_pairs(i, True, False))
            for i in fields
        )

    weights = initial_weights
    for _ in range(n_iterations if counts else 0):
        posteriors = {pattern: weights.probability(pattern) for pattern in counts}
        matches = {pattern: n * posteriors[pattern] for pattern, n in counts.items()}
        non_matches = {
            pattern: n * (1 - posteriors[pattern]) for pattern, n in counts.items()
        }
        match_rate = math.fsum(matches.values()) / sum(counts.values())
        weights = MatchWeights(
            match_rate,
            estimate_agreement_rates(matches),
            estimate_agreement_rates(non_matches),
        )
    return weights
