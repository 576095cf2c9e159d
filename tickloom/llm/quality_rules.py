"""An interpretable, rule-based quality classifier (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees are trained on text statistics. Every path from a root is a candidate
rule, and a lasso selects and weights a few. The rules compile to a single column expression, so
scoring stays in the JVM and unused statistics are never computed.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import all_of
from tickloom.llm.corpus import sample_labelled_texts, null_to_empty
from tickloom.llm.logistic import fit_logistic, sigmoid
from tickloom.runtime.scratch import staged

_N_BINS = 128
_MIN_LEAF_ROWS = 2
_LEARNING_RATE = 0.3


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log-odds of good quality: ``intercept`` plus each matching rule's weight."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability of good quality from :func:`compute_text_statistics` columns."""
        terms = [
            F.when(
                all_of(cond.holds(F.col(cond.statistic)) for cond in rule), weight
            ).otherwise(0)
            for rule, weight in self.weights.items()
        ]
        logit = F.aggregate(
            F.array(F.lit(self.intercept), *terms), F.lit(0.0), operator.add
        )
        return 1 / (1 + F.exp(-logit))

    def __str__(self) -> str:
        by_weight = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_weight
        )
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def compute_text_statistics(docs_df: DataFrame, passthrough_col: str) -> DataFrame:
    """Return ``passthrough_col`` and full-text statistics valid in any space-delimited language."""
    text = F.col("text")
    parsed_df = docs_df.select(
        passthrough_col, null_to_empty("text").alias("text")
    ).select(
        passthrough_col,
        F.length(text).alias("n_chars"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_extract_all(text, F.lit(r"\S+"), 0).alias("words"),
        F.regexp_replace(text, r"[\p{L}\p{M}\s]+", "").alias("signs"),
        F.split(text, "\n").alias("lines"),
    )
    n_chars = F.col("n_chars")
    n_words = F.size("words")
    n_lines = F.size("lines")
    bigrams = F.zip_with(
        "words", F.slice("words", 2, n_words), lambda a, b: F.xxhash64(a, b)
    )
    short_words = F.filter("words", lambda word: F.length(word) <= 3)
    terminated_lines = F.filter("lines", lambda line: F.rtrim(line).endswith("."))

    def safe_divide(count: Column, total: Column) -> Column:
        return count / F.greatest(total, F.lit(1))

    def count_non_letters(pattern: str) -> Column:
        return F.regexp_count("signs", F.lit(pattern))

    statistics = {
        "n_words": n_words,
        "chars_per_word": safe_divide(n_chars, n_words),
        "words_per_line": safe_divide(n_words, n_lines),
        "capital_share": safe_divide(F.col("n_capitals"), n_chars),
        "digit_share": safe_divide(count_non_letters(r"\p{N}"), n_chars),
        "symbol_share": safe_divide(
            count_non_letters(r"""[^\p{N}.,;:?'"()-]"""), n_chars
        ),
        "stops_per_word": safe_divide(count_non_letters("[.?]"), n_words),
        "commas_per_word": safe_divide(count_non_letters(","), n_words),
        "short_word_share": safe_divide(F.size(short_words), n_words),
        "distinct_word_share": safe_divide(F.size(F.array_distinct("words")), n_words),
        "distinct_pair_share": safe_divide(F.size(F.array_distinct(bigrams)), n_words),
        "distinct_line_share": safe_divide(F.size(F.array_distinct("lines")), n_lines),
        "ended_line_share": safe_divide(F.size(terminated_lines), n_lines),
    }
    return parsed_df.select(
        passthrough_col,
        *(x.cast("double").alias(name) for name, x in statistics.items()),
    )


def fit_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_labelled: int = 30_000,
    n_trees: int = 40,
    max_conditions: int = 3,
    sparsity: float = 0.03,
) -> RuleEnsemble:
    """Train on up to ``max_labelled`` documents labelled in ``labels_df`` (``doc_id, quality``).

    The lasso penalty is ``sparsity`` times the square root of the sample size. With a single class,
    the model has no rules and always predicts that class; with no labels, every text scores 0.5.
    """
    labelled_df = sample_labelled_texts(docs_df, labels_df, "quality", max_labelled)
    with staged(compute_text_statistics(labelled_df, "label")) as features_df:
        sample = features_df.limit(max_labelled).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    values = {name: sample[name].to_numpy() for name in sample.column_names}
    label = values.pop("label")

    has_both_classes = 0 < label.sum() < len(label)
    paths = (
        _Booster(values, label).paths(n_trees, max_conditions)
        if has_both_classes
        else ()
    )
    # Deduplicate rules that match the same examples, keeping the shortest.
    rule_by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(set(paths), key=lambda rule: (len(rule), rule)):
        rule_by_coverage.setdefault(
            np.packbits(_evaluate_rule(rule, values)).tobytes(), rule
        )
    rules = list(rule_by_coverage.values())

    rule_matrix = np.array([_evaluate_rule(rule, values) for rule in rules], bool)
    rule_matrix = rule_matrix.reshape(len(rules), len(label)).T
    penalty = sparsity * np.sqrt(len(label))
    intercept, weights = fit_logistic(rule_matrix, label, np.ones(len(label)), penalty)
    return RuleEnsemble(
        intercept, {r: float(w) for r, w in zip(rules, weights) if abs(w) > 1e-6}
    )


def score_quality(docs_df: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id, score`` for each row of ``docs_df``, based on its full-text statistics.

    Null text is scored as empty text, whose word and character counts and ratios are 0.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input
    returns an empty result.
    """
    return compute_text_statistics(docs_df, "doc_id").select(
        "doc_id", model.score().alias("score")
    )


def _evaluate_rule(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([cond.holds(values[cond.statistic]) for cond in rule])


class _Booster:
    """Histogram-based gradient boosting that keeps only the decision paths of its trees."""

    def __init__(self, values: dict[str, np.ndarray], label: np.ndarray):
        self._values, self._label = values, label
        self._cuts = {
            name: _compute_bin_thresholds(column) for name, column in values.items()
        }
        self._bins = {
            name: np.searchsorted(self._cuts[name], values[name]) for name in values
        }
        self._logit = np.full(len(label), np.log(label.mean() / (1 - label.mean())))

    def paths(self, n_trees: int, depth: int) -> Iterator[Rule]:
        """Yield candidate rules, subsampling half of the features per tree for diversity."""
        rng = np.random.default_rng(0)
        for _ in range(n_trees):
            features = rng.permutation(list(self._values))[
                : len(self._values) // 2 + 1
            ].tolist()
            yield from self._grow((), np.arange(len(self._label)), features, depth)

    def _grow(
        self, path: Rule, rows: np.ndarray, features: list[str], depth: int
    ) -> Iterator[Rule]:
        prob = sigmoid(self._logit[rows])
        residual = self._label[rows] - prob
        variance = prob * (1 - prob)
        splits = (
            self._best_split(feature, rows, residual, variance)
            for feature in features
            if depth
        )
        gain, feature, threshold = max(splits, default=(0.0, "", 0.0))
        if gain < 1:
            self._logit[rows] += _LEARNING_RATE * residual.sum() / (variance.sum() + 1)
            return
        for above in (False, True):
            condition = Condition(feature, above, threshold)
            # A new bound replaces any earlier bound with the same feature and direction.
            rule = tuple(
                sorted(
                    [*(cond for cond in path if cond[:2] != condition[:2]), condition]
                )
            )
            yield rule
            child_rows = rows[condition.holds(self._values[feature][rows])]
            yield from self._grow(rule, child_rows, features, depth - 1)

    def _best_split(
        self, feature: str, rows: np.ndarray, residual: np.ndarray, variance: np.ndarray
    ) -> tuple[float, str, float]:
        bins = self._bins[feature][rows]
        thresholds = np.append(self._cuts[feature], np.inf)
        n, g, h = (
            np.bincount(bins, x, len(thresholds)).cumsum()
            for x in (None, residual, variance)
        )
        gain = (
            g**2 / (h + 1)
            + (g[-1] - g) ** 2 / (h[-1] - h + 1)
            - g[-1] ** 2 / (h[-1] + 1)
        )
        gain[np.minimum(n, n[-1] - n) < _MIN_LEAF_ROWS] = 0
        # Tied gains span a gap between examples, where the middle threshold generalises best.
        best_bins = np.flatnonzero(gain == gain.max())
        return (
            float(gain.max()),
            feature,
            float(thresholds[best_bins[len(best_bins) // 2]]),
        )


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at quantiles and in the widest gaps."""
    distinct = np.unique(column)
    quantile_idx = np.searchsorted(
        distinct, np.quantile(column, np.linspace(0, 1, _N_BINS))
    )
    lower_idx = np.union1d(quantile_idx, np.argsort(np.diff(distinct))[-_N_BINS // 4 :])
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
