"""Interpretable rule-based quality classifier (RuleFit; Friedman and Popescu, 2008).

A random forest trained on text statistics generates one candidate rule per decision path. A lasso
logistic regression selects and weights a sparse subset. The model is scored as a column expression.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.llm.frames import unique_column_name
from medlattice.llm.labels import labelled_sample
from medlattice.llm.text_statistics import text_counts
from medlattice.scratch import Snapshot, materialize, scratch_scope

SAMPLE_ROWS = 20_000

# Maps each statistic to its (numerator, denominator) in ``text_counts``. None means a raw count.
STATISTICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "echo_share": ("n_echoed_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "sentence_end_rate": ("n_sentence_ends", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions ``(statistic, "<=" or ">", threshold)``."""

    conditions: tuple[tuple[str, str, float], ...]

    def __str__(self) -> str:
        return " and ".join(
            f"{name} {op} {threshold:.4g}" for name, op, threshold in self.conditions
        )

    def indicator(self, stats_col: str) -> Column:
        """Return 1.0 where the struct column ``stats_col`` satisfies the rule, otherwise 0.0."""
        predicates = (
            f"{stats_col}.{name} {op} {threshold!r}D"
            for name, op, threshold in self.conditions
        )
        return F.expr(" AND ".join(predicates)).cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of label 1 as the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        lines = (f"{weight:+.3f} if {rule}" for rule, weight in self.weights.items())
        return "\n".join([f"{self.intercept:+.3f} always", *lines])

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, in one pass without a shuffle.

        The score depends only on the text. All statistics of a null or empty text are 0. All rows,
        including duplicates, and all other columns are preserved.
        """
        stats_col = unique_column_name(docs, "_statistics")
        terms = (
            rule.indicator(stats_col) * weight for rule, weight in self.weights.items()
        )
        log_odds = sum(terms, F.lit(self.intercept))
        probability = 1 / (1 + F.exp(-log_odds))
        return (
            _with_statistics(docs, stats_col)
            .withColumn("score", probability)
            .drop(stats_col)
        )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    trees: int = 24,
    max_depth: int = 3,
    l1_penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble on at most ``sample_rows`` labelled documents (see ``labelled_sample``).

    A higher ``l1_penalty`` selects fewer rules. Duplicate rows count once. If either class is
    missing from the sample, the model has no rules and predicts the smoothed prior of label 1.
    """
    sample_stats = _with_statistics(
        labelled_sample(docs, labels, label_col, sample_rows), "statistics"
    )
    deduplicated = sample_stats.select("doc_id", "label", "statistics").distinct()
    # A deterministic order makes the forest's bootstrap samples independent of the partitioning.
    ordered = deduplicated.orderBy(F.xxhash64("doc_id", "statistics")).limit(
        sample_rows
    )
    with scratch_scope():
        sample = Snapshot(ordered, positives=F.count_if(F.col("label") == 1))
        positives = sample.metrics["positives"]
        negatives = sample.count - positives
        rules = (
            _generate_candidate_rules(sample.rows, trees, max_depth, seed)
            if positives and negatives
            else []
        )
        if not rules:
            return RuleEnsemble(math.log((positives + 1) / (negatives + 1)), {})
        lasso = LogisticRegression(
            regParam=l1_penalty,
            elasticNetParam=1.0,
            standardization=False,
            weightCol="count",
            tol=1e-4,
        ).fit(_count_rule_patterns(sample.rows, rules))
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _with_statistics(docs: DataFrame, output_col: str) -> DataFrame:
    counts = F.col(output_col)
    statistics = [
        (
            counts[numerator]
            / (F.greatest(counts[denominator], F.lit(1)) if denominator else 1)
        ).alias(statistic)
        for statistic, (numerator, denominator) in STATISTICS.items()
    ]
    docs_with_counts = docs.withColumn(output_col, text_counts(docs.sparkSession))
    return docs_with_counts.withColumn(output_col, F.struct(*statistics))


def _count_rule_patterns(sample: DataFrame, rules: list[Rule]) -> DataFrame:
    """Count rows by label and combination of matching rules."""
    indicators = F.array(*(rule.indicator("statistics") for rule in rules)).alias(
        "features"
    )
    pattern_counts = (
        sample.select("label", indicators).groupBy("label", "features").count()
    )
    ordered = materialize(
        pattern_counts.coalesce(1).sortWithinPartitions("label", "features")
    )
    return ordered.withColumn("features", array_to_vector(ordered.features))


def _generate_candidate_rules(
    sample: DataFrame, trees: int, max_depth: int, seed: int
) -> list[Rule]:
    features = array_to_vector(F.array(*(f"statistics.{name}" for name in STATISTICS)))
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=2,
        seed=seed,
    ).fit(sample.select("label", features.alias("features")).coalesce(1))
    return sorted(
        {rule for tree in forest.trees for rule in parse_tree_paths(tree.toDebugString)}
    )


def parse_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Parse an MLlib tree's ``toDebugString`` into one rule per path to a non-root node."""
    feature_names = list(STATISTICS)
    path = {}
    for indent, feature_index, op, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = (feature_names[int(feature_index)], op, float(threshold))
        yield Rule(tuple(sorted(path.values())))
