"""A generalised additive model with pairwise interactions, trained by cyclic boosting of shallow trees.

A row's log odds are a sum of lookup table entries: one table per feature, indexed by the feature's bin, and one
per selected feature pair. Boosting adds a small tree to each table in round-robin order, so the effect is spread
across correlated features (Lou et al., "Accurate intelligible models with pairwise interactions", 2013).

Bags of bounded size are boosted in parallel. Because the model is additive, averaging the bags' tables yields
a model of the same form, so more training data increases the number of tasks rather than their duration.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkpi.llm.batches import matrix_of

# Number of single-feature bins merged into one bin along each axis of a pair's table.
PAIR_BIN_WIDTH = 4
# Number of times each group of examples is boosted, each time with a different validation fold.
BAGS_PER_GROUP = 8
# L2 penalty added to each leaf's Hessian sum, which shrinks leaf values towards zero.
LEAF_L2_REGULARIZATION = 1.0
# Stop after this many cycles in which the mean validation loss does not improve by EARLY_STOPPING_TOLERANCE.
EARLY_STOPPING_ROUNDS = 10
EARLY_STOPPING_TOLERANCE = 1e-4

# The features that index a table: none for the intercept, one for a main effect, two for an interaction.
Term = tuple[int, ...]
TermTables = dict[Term, np.ndarray]


class BoostingParams(NamedTuple):
    """Training hyperparameters. Each task processes about ``bag_rows`` examples."""

    n_bins: int = 64
    n_pairs: int = 8
    max_cycles: int = 200
    learning_rate: float = 0.05
    bag_rows: int = 16_000


class AdditiveModel(NamedTuple):
    """A fitted model. ``cuts`` holds each feature's bin edges, and ``tables`` the log odds per bin (row-major)."""

    cuts: Sequence[np.ndarray]
    tables: Mapping[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every row, for each feature."""
        return np.array(
            [
                np.searchsorted(cuts, values)
                for cuts, values in zip(self.cuts, features.T, strict=True)
            ]
        )

    def shape(self, term: Term) -> tuple[int, ...]:
        """Return the number of bins along each axis of a term's table."""
        return tuple(
            len(self.cuts[feature]) // _bin_width(term) + 1 for feature in term
        )

    def edges(self, term: Term) -> list[np.ndarray]:
        """Return the bin edges along each axis of a term's table. A value on an edge falls in the lower bin."""
        return [
            self.cuts[feature][_bin_width(term) - 1 :: _bin_width(term)]
            for feature in term
        ]

    def cells(self, term: Term, bins: np.ndarray) -> np.ndarray:
        """Return each row's flat index into a term's table."""
        cells = np.zeros(bins.shape[1], np.intp)
        for feature, size in zip(term, self.shape(term)):
            cells = cells * size + bins[feature] // _bin_width(term)
        return cells

    def contributions(self, bins: np.ndarray) -> np.ndarray:
        """Return each term's contribution to the log odds of every row."""
        return np.array(
            [table[self.cells(term, bins)] for term, table in self.tables.items()]
        )


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Apply the logistic function. Infinite log odds are supported."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_additive_model(
    examples: DataFrame, n_features: int, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a model on materialized rows of ``features``, a 0/1 ``label`` and ``lot``, a hash used for bag assignment.

    Main effects are boosted first. All feature pairs are then ranked by the residual gain of one split per feature,
    and the top pairs are boosted on top of the main effects. Unless both classes are present, the model is
    intercept-only and predicts the single observed label, or 0.5 if there are no labels.
    """
    n_rows, base_rate = examples.agg(F.count("*"), F.avg("label")).first()
    if base_rate in (None, 0, 1):
        intercept = (
            0.0 if base_rate is None else math.copysign(math.inf, base_rate - 0.5)
        )
        return AdditiveModel([np.empty(0)] * n_features, {(): np.array([intercept])})

    model = AdditiveModel(
        _quantile_bin_edges(examples, params.n_bins),
        {(): np.array([math.log(base_rate / (1 - base_rate))])},
    )
    n_bags = BAGS_PER_GROUP * math.ceil(n_rows / params.bag_rows)
    first_bag = f"int(pmod(lot, {n_bags}) - pmod(lot, {BAGS_PER_GROUP}))"
    bags = examples.selectExpr(
        "*",
        f"explode(sequence({first_bag}, {first_bag} + {BAGS_PER_GROUP - 1})) AS bag",
    )
    bags = bags.repartitionById(n_bags, "bag")

    def add_terms(model: AdditiveModel, terms: Sequence[Term]) -> AdditiveModel:
        tables = (
            _mean_over_bags(
                bags, model, lambda bag: _boost_terms(bag, model, terms, params)
            )
            if terms
            else {}
        )
        return model._replace(tables={**model.tables, **tables})

    main_effects = add_terms(model, [(feature,) for feature in range(n_features)])
    gains = _mean_over_bags(
        bags, main_effects, lambda bag: _pair_gains(bag, main_effects)
    )
    return add_terms(
        main_effects, sorted(gains, key=lambda pair: -gains[pair][0])[: params.n_pairs]
    )


class _Bag(NamedTuple):
    """Binned examples and their current log odds. The first ``n_judges`` rows are held out for early stopping."""

    bins: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray
    n_judges: int


def _bin_width(term: Term) -> int:
    return PAIR_BIN_WIDTH if len(term) == 2 else 1


def _quantile_bin_edges(examples: DataFrame, n_bins: int) -> list[np.ndarray]:
    """Compute approximately equal-frequency bin edges, each midway between two observed values.

    Values are rounded to three significant digits, so the histograms stay small regardless of the row count.
    """
    values = examples.select(F.posexplode("features").alias("feature", "value"))
    unit = "pow(10, coalesce(floor(log10(abs(value))), 0) - 2)"
    counts = values.groupBy(
        "feature", F.expr(f"rint(value / {unit}) * {unit} AS value")
    ).count()
    histograms = counts.groupBy("feature").agg(
        F.expr("sort_array(collect_list(array(value, count)))")
    )
    cuts = []
    for _, histogram in sorted(histograms.collect()):
        value, count = np.array(histogram).T
        quantile = (np.cumsum(count) - count / 2) * n_bins // count.sum()
        cuts.append(((value[:-1] + value[1:]) / 2)[np.diff(quantile) > 0])
    return cuts


def _mean_over_bags(
    bags: DataFrame, model: AdditiveModel, fit_fn: Callable[[_Bag], TermTables]
) -> TermTables:
    """Apply ``fit_fn`` to each bag and average the tables, using decimals so the result is order-independent."""

    def fit_bag(rows: pa.Table) -> pa.Table:
        hashes = rows["lot"].to_numpy()
        is_train = hashes % BAGS_PER_GROUP != rows["bag"].to_numpy() % BAGS_PER_GROUP
        rows = rows.take(np.lexsort([rows["label"].to_numpy(), hashes, is_train]))
        bins = model.bins(matrix_of(rows["features"]))
        tables = fit_fn(
            _Bag(
                bins,
                rows["label"].to_numpy(),
                model.contributions(bins).sum(0),
                np.sum(~is_train),
            )
        )
        terms = pa.array(tables, pa.list_(pa.int32()))
        entries = pa.array(tables.values(), pa.list_(pa.float64()))
        return pa.table({"term": terms, "entries": entries})

    tables = bags.groupBy("bag").applyInArrow(
        fit_bag, "term array<int>, entries array<double>"
    )
    cells = tables.selectExpr("term", "posexplode(entries) AS (cell, entry)").groupBy(
        "term", "cell"
    )
    means = cells.agg(F.expr("double(avg(CAST(entry AS DECIMAL(24, 12)))) AS entry"))
    mean_tables = means.groupBy("term").agg(
        F.expr("sort_array(collect_list(struct(cell, entry))).entry")
    )
    return {
        tuple(term): np.array(entries)
        for term, entries in sorted(mean_tables.collect())
    }


def _boost_terms(
    bag: _Bag, model: AdditiveModel, terms: Sequence[Term], params: BoostingParams
) -> TermTables:
    """Boost each term by one tree per cycle, and return the tables from the cycle with the best validation loss."""
    cells, log_odds = {
        term: model.cells(term, bag.bins) for term in terms
    }, bag.log_odds.copy()
    tables = {term: np.zeros(math.prod(model.shape(term))) for term in terms}
    validation = slice(bag.n_judges or None)
    train = slice(bag.n_judges, None)

    def compute_validation_loss() -> float:
        return np.logaddexp(
            0, (1 - 2 * bag.labels[validation]) * log_odds[validation]
        ).mean()

    best_loss = compute_validation_loss()
    best_cycle = 0
    best_tables = dict(tables)
    for cycle in range(1, params.max_cycles + 1):
        for term in terms:
            histogram = _gradient_histogram(
                cells[term][train],
                model.shape(term),
                bag.labels[train],
                log_odds[train],
            )
            leaves = (
                _find_feature_splits(histogram)
                if len(term) == 1
                else _find_pair_splits(histogram)[1]
            )
            gradient, hessian = (
                np.bincount(leaves, sums.ravel()) for sums in histogram
            )
            step = (
                params.learning_rate * gradient / (hessian + LEAF_L2_REGULARIZATION)
            )[leaves]
            tables[term] = tables[term] + step
            log_odds += step[cells[term]]
        if (loss := compute_validation_loss()) < best_loss - EARLY_STOPPING_TOLERANCE:
            best_loss = loss
            best_cycle = cycle
            best_tables = dict(tables)
        elif cycle - best_cycle >= EARLY_STOPPING_ROUNDS:
            break
    return best_tables


def _pair_gains(bag: _Bag, model: AdditiveModel) -> TermTables:
    """Return each pair's interaction gain: the extra gain from splitting on both features rather than just one."""
    gains = {}
    for pair in combinations(range(len(bag.bins)), 2):
        gain, _ = _find_pair_splits(
            _gradient_histogram(
                model.cells(pair, bag.bins), model.shape(pair), bag.labels, bag.log_odds
            )
        )
        gains[pair] = np.array([gain.max() - max(gain[-1].max(), gain[:, -1].max())])
    return gains


def _gradient_histogram(
    cells: np.ndarray, shape: tuple[int, ...], labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the negative gradient and the Hessian of the log loss in each cell of a table."""
    predicted = probability(log_odds)
    derivatives = (labels - predicted, predicted * (1 - predicted))
    return np.array(
        [
            np.bincount(cells, weights, math.prod(shape)).reshape(shape)
            for weights in derivatives
        ]
    )


def _gain(*leaves: np.ndarray) -> np.ndarray:
    """Return the gain from a Newton step in each leaf, given the leaves' gradient and Hessian sums."""
    return sum(
        gradient**2 / (np.abs(hessian) + LEAF_L2_REGULARIZATION)
        for gradient, hessian in leaves
    )


def _find_feature_splits(histogram: np.ndarray) -> np.ndarray:
    """Return each bin's leaf index in the best single-feature tree with at most three leaves."""
    cumulative = histogram.cumsum(1)
    first = cumulative[:, :, None]
    second = cumulative[:, None, :]
    total = cumulative[:, -1:, None]
    gains = np.triu(_gain(first, second - first, total - second))
    return np.searchsorted(
        np.unravel_index(gains.argmax(), gains.shape), np.arange(len(gains))
    )


def _find_pair_splits(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain of a four-way split after each cell of a pair's table, and each cell's quadrant in the best."""
    top_left = histogram.cumsum(1).cumsum(2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    gains = _gain(
        top_left, top - top_left, left - top_left, total - top - left + top_left
    )
    (row, column), (rows, columns) = np.unravel_index(
        gains.argmax(), gains.shape
    ), np.indices(gains.shape)
    return gains, (2 * (rows > row) + (columns > column)).ravel()
