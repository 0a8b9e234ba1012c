"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables: one per binned feature, and one for each of a few feature pairs. Boosting
cycles through the tables, updating each with a shallow tree fitted on its features and scaled by the learning rate.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation added to each leaf's Hessian sum, so that leaves with few rows stay near zero.
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for binning and boosting."""

    bins: int = 32
    pairs: int = 6
    cycles: int = 60
    depth: int = 2
    rate: float = 0.05


@dataclass(frozen=True)
class AdditiveModel:
    """``edges`` holds each feature's bin edges. ``tables`` maps one or two feature indices to log-odds per bin."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        With no training rows, every predicted probability is 0.5.
        """
        prior_odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
        model = cls(
            [_compute_bin_edges(column, config.bins) for column in features.T],
            float(np.log(prior_odds)),
            {},
        )
        bins = model._bins(features)
        model._boost([(feature,) for feature in range(len(bins))], bins, labels, config)

        main_effect_probs = model.probabilities(features)
        pairs = combinations(range(len(bins)), 2)
        pair_gains = {
            pair: _interaction_gain(
                model._histogram(pair, bins, labels, main_effect_probs)
            )
            for pair in pairs
        }
        model._boost(
            sorted(pair_gains, key=pair_gains.get, reverse=True)[: config.pairs],
            bins,
            labels,
            config,
        )
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        return _logistic(self._log_odds(self._bins(features)))

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def _log_odds(self, bins: list[np.ndarray]) -> np.ndarray:
        contributions = (
            table[tuple(bins[feature] for feature in term)]
            for term, table in self.tables.items()
        )
        return sum(contributions, np.full(len(bins[0]), self.intercept))

    def _histogram(
        self, term: tuple, bins: list[np.ndarray], labels: np.ndarray, probs: np.ndarray
    ) -> np.ndarray:
        """Sum the residuals and log-loss Hessians for each cell of a term's table."""
        shape = [len(self.edges[feature]) + 1 for feature in term]
        cell_indices = np.ravel_multi_index([bins[feature] for feature in term], shape)
        sums = [
            np.bincount(cell_indices, weights, np.prod(shape))
            for weights in (labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *shape))

    def _boost(
        self,
        terms: list[tuple],
        bins: list[np.ndarray],
        labels: np.ndarray,
        config: BoostingConfig,
    ) -> None:
        log_odds = self._log_odds(bins)
        for _ in range(config.cycles):
            for term in terms:
                histogram = self._histogram(term, bins, labels, _logistic(log_odds))
                step = config.rate * _fit_shallow_tree(histogram, config.depth)
                self.tables[term] = self.tables.get(term, 0) + step
                log_odds += step[tuple(bins[feature] for feature in term)]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place half of the edges at quantiles and space the rest evenly, so that rare outliers get separate bins."""
    if not len(values):
        return values
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _LEAF_PENALTY)


def _fit_shallow_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree to a histogram, and return the Newton step of each cell's leaf."""
    total = histogram.reshape(2, -1).sum(axis=1)
    best_gain = _gain(total)
    best_axis = 0
    best_split = 0
    for axis in range(1, histogram.ndim if depth else 0):
        left_sums = (
            histogram.swapaxes(1, axis)
            .reshape(2, histogram.shape[axis], -1)
            .sum(axis=2)
            .cumsum(axis=1)[:, :-1]
        )
        gains = _gain(left_sums) + _gain(total[:, None] - left_sums)
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_axis = axis
            best_split = gains.argmax() + 1
    if not best_axis:
        return np.full(histogram.shape[1:], total[0] / (total[1] + _LEAF_PENALTY))
    children = np.split(histogram, [best_split], best_axis)
    return np.concatenate(
        [_fit_shallow_tree(child, depth - 1) for child in children], best_axis - 1
    )


def _interaction_gain(histogram: np.ndarray) -> float:
    """Return the gain of the best split of a feature pair's histogram into four quadrants."""
    prefix_sums = histogram.cumsum(axis=1).cumsum(axis=2)
    rows = prefix_sums[:, :, -1:]
    columns = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    quadrants = (
        prefix_sums,
        rows - prefix_sums,
        columns - prefix_sums,
        total - rows - columns + prefix_sums,
    )
    return float(sum(map(_gain, quadrants)).max())
