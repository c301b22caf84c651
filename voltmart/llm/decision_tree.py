"""A binary decision tree stored in flat arrays, so the task that parses a page can also classify its blocks."""

from typing import NamedTuple

import numpy as np


class DecisionTree(NamedTuple):
    """A sample goes to child ``lower`` if its ``feature`` is at most ``threshold``, otherwise to ``lower + 1``.

    A leaf's ``lower`` points to itself and its threshold is infinite. ``verdict`` is the predicted class.
    """

    feature: np.ndarray
    threshold: np.ndarray
    lower: np.ndarray
    verdict: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, max_depth: int, min_gain: float
    ) -> "DecisionTree":
        """Fit a tree, splitting where overall Gini impurity drops by ``min_gain``. An empty fit predicts False."""
        nodes, queue = [], [(np.arange(len(samples)), 0)]
        for node_id, (indices, depth) in enumerate(queue):
            majority_label = 2 * labels[indices].sum() > len(indices)
            if depth < max_depth and (
                split := _find_best_split(
                    samples[indices], labels[indices], min_gain * len(samples)
                )
            ):
                nodes.append((*split, len(queue), majority_label))
                left_mask = samples[indices, split[0]] <= split[1]
                queue += (indices[left_mask], depth + 1), (
                    indices[~left_mask],
                    depth + 1,
                )
            else:
                nodes.append((0, np.inf, node_id, majority_label))
        return cls(*map(np.array, zip(*nodes)))

    def predict(self, samples: np.ndarray) -> np.ndarray:
        indices = np.arange(len(samples))
        nodes = np.zeros(len(samples), np.intp)
        while (self.lower[nodes] != nodes).any():
            nodes = self.lower[nodes] + (
                samples[indices, self.feature[nodes]] > self.threshold[nodes]
            )
        return self.verdict[nodes]


def _find_best_split(
    samples: np.ndarray, labels: np.ndarray, min_gain: float
) -> tuple[int, float] | None:
    count, positives = len(samples), labels.sum()
    if positives in (0, count):
        return None
    best_split = None
    best_impurity = positives * (1 - positives / count) - min_gain / 2
    left_counts = np.arange(1, count)
    for feature, values in enumerate(samples.T):
        order = np.argsort(values, kind="stable")
        values = values[order]
        left_positives = np.cumsum(labels[order])[:-1]
        impurity = left_positives * (1 - left_positives / left_counts) + (
            positives - left_positives
        ) * (1 - (positives - left_positives) / (count - left_counts))
        impurity[values[:-1] == values[1:]] = np.inf
        if impurity[idx := impurity.argmin()] < best_impurity:
            best_split = (feature, (values[idx] + values[idx + 1]) / 2)
            best_impurity = impurity[idx]
    return best_split
