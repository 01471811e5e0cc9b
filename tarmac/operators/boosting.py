"""Boosted trees that stop when more of them no longer help."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame


def best_round(losses: Sequence[float], patience: int) -> tuple[int, bool]:
    """The number of rounds with the least loss, and whether ``patience`` rounds without a better one followed."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


def fit_with_patience(trees: GBTClassifier, train: DataFrame, validation: DataFrame, patience: int = 50) -> GBTClassificationModel:
    """Boost on ``train`` until the loss on ``validation`` has not improved for ``patience`` rounds, and keep the best.

    A passing rise of the loss does not end the training. The seed fixes each
    tree, whatever follows it, so trying twice as many rounds repeats the
    earlier ones, and the model is fitted once more with the best number.
    At most ``trees.getMaxIter()`` rounds are tried. Without validation rows
    all of them are kept.
    """
    limit = trees.getMaxIter()
    if validation.isEmpty():
        return trees.fit(train)
    rounds = min(patience + 10, limit)
    while True:
        model = trees.copy({trees.maxIter: rounds}).fit(train)
        best, settled = best_round(model.evaluateEachIteration(validation), patience)
        if settled or rounds == limit:
            return model if best == rounds else trees.copy({trees.maxIter: best}).fit(train)
        rounds = min(2 * rounds, limit)
