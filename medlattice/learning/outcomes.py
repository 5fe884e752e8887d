"""Prediction of whether a compound is effective against a disease, based on past trials.

The model is a logistic regression on graph path counts. Features are derived only from the graph,
so one trial's outcome cannot leak into another trial's score.
"""

import datetime
import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.analysis.evidence import (
    get_bindings,
    disease_genes,
    gene_path_loads,
    get_trial_pairs,
)
from medlattice.analysis.regulation import PAIR_KEY, Regulation
from medlattice.graph import Graph
from medlattice.operators.joins import fanout_join, skew_join
from medlattice.operators.nodes import filter_by_ids
from medlattice.operators.sets import shared_members
from medlattice.scratch import Snapshot, materialize
from medlattice.sources.results import publish

log = logging.getLogger(__name__)

FEATURES = ("opposed_genes", "aligned_genes", "gene_paths", "weighted_gene_paths")

# Maximum load (path count) at which a gene's paths are enumerated: at most 50 paths per edge.
_LISTED_LOAD = 10_000


@dataclass(frozen=True)
class GenePaths:
    """The two hops of compound-gene-disease paths; ``bound`` includes each gene's ``load``."""

    bound: DataFrame
    associated: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> "GenePaths":
        """Materialize both hops, excluding genes that are not on any path."""
        bindings = get_bindings(edges)
        associations = disease_genes(edges)
        path_counts = materialize(gene_path_loads(bindings, associations))
        return cls(
            materialize(skew_join(bindings, path_counts, "gene_id")),
            materialize(skew_join(associations, path_counts, "gene_id", "left_semi")),
        )


def with_features(paths: GenePaths, gene_counts: DataFrame) -> DataFrame:
    """Add the remaining ``FEATURES`` to distinct pairs with opposed and aligned gene counts.

    Gene sets are intersected only for these pairs, which avoids a cross join of each gene's
    compounds and diseases.
    """
    gene_counts = materialize(gene_counts)
    shared_genes = shared_members(
        gene_counts.select(*PAIR_KEY), paths.bound, paths.associated, ["gene_id"]
    )
    return _with_path_counts(gene_counts, shared_genes)


def candidate_features(paths: GenePaths, regulation: Regulation) -> DataFrame:
    """Compute ``FEATURES`` for all candidate pairs, which far outnumber the edges.

    Paths through low-degree genes are few enough to enumerate. Paths through hub genes are found by
    set intersection, only for candidates whose disease is associated with a hub gene.
    """
    opposed = regulation.gene_counts().filter(F.col("opposed_genes") > 0)
    candidates = materialize(regulation.untried_pairs(opposed))
    is_low_degree = F.col("load") <= _LISTED_LOAD
    low_degree_paths = fanout_join(
        paths.bound.filter(is_low_degree), paths.associated, "gene_id"
    )
    hub_bindings = materialize(paths.bound.filter(~is_low_degree))
    hub_associations = materialize(
        filter_by_ids(paths.associated, "gene_id", hub_bindings.select("gene_id"))
    )
    diseases = materialize(hub_associations.select("disease_id").distinct())
    hub_candidates = filter_by_ids(candidates.select(*PAIR_KEY), "disease_id", diseases)
    hub_paths = shared_members(
        hub_candidates, hub_bindings, hub_associations, ["gene_id"]
    )
    return _with_path_counts(candidates, low_degree_paths.unionByName(hub_paths))


def _with_path_counts(gene_counts: DataFrame, paths: DataFrame) -> DataFrame:
    path_counts = paths.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("gene_paths"),
        F.sum(1 / F.sqrt("load")).alias("weighted_gene_paths"),
    )
    return gene_counts.join(path_counts, PAIR_KEY, "left").fillna(0)


def trial_features(
    paths: GenePaths, regulation: Regulation, labels: DataFrame
) -> DataFrame:
    """Return trials that have a compound and a disease, with ``FEATURES`` (0 if no evidence)."""
    pairs = get_trial_pairs(labels)
    features = with_features(
        paths, pairs.join(regulation.gene_counts(pairs), PAIR_KEY, "left")
    )
    return materialize(skew_join(labels, features, PAIR_KEY))


def _log_features() -> list[Column]:
    return [F.log1p(feature) for feature in FEATURES]


def _has_outcome() -> Column:
    return F.col("outcome").isin(0, 1)


def train(trials: DataFrame, model_path: str) -> LogisticRegressionModel:
    """Fit the model on trials with a known outcome and save it to a new path."""
    examples = trials.filter(_has_outcome()).select(*FEATURES, "outcome")
    # Laplace smoothing: one success and one failure with all-zero features keep the fit defined
    # when the training set is empty or has only one class.
    zero_features = [F.lit(0)] * len(FEATURES)
    prior = trials.sparkSession.range(2, numPartitions=1).select(*zero_features, "id")
    training = examples.union(prior).select(
        array_to_vector(F.array(*_log_features())).alias("features"),
        F.col("outcome").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-5).fit(training)
    model.save(model_path)
    return model


def predict_probability(model: LogisticRegressionModel) -> Column:
    """Return the predicted success probability as a native expression that supports codegen."""
    margin = F.lit(model.intercept)
    for weight, value in zip(
        model.coefficients.toArray().tolist(), _log_features(), strict=True
    ):
        margin = margin + weight * value
    return F.round(1 / (1 + F.exp(-margin)), 6)


def score_later_trials(
    graph: Graph, labels: DataFrame, cutoff: datetime.date, folder: str
) -> DataFrame:
    """Train on trials reported before ``cutoff`` and score those reported on or after it.

    Writes the ``model`` to ``folder``, along with its ``quality`` metrics on the holdout trials
    that have a known outcome.
    """
    trials = trial_features(GenePaths.of(graph.edges), Regulation.of(graph), labels)
    is_before_cutoff = F.col("reported_on") < cutoff
    model = train(trials.filter(is_before_cutoff), f"{folder}/model")
    scored = trials.filter(~is_before_cutoff).withColumn(
        "score", predict_probability(model)
    )
    publish(quality(scored), f"{folder}/quality", "json")
    return scored.select("label_id", "compound_id", "disease_id", "score")


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of metrics for labelled trials: count, successes, Brier score and ROC AUC."""
    labelled = Snapshot(
        scored.filter(_has_outcome()).select("score", "outcome"),
        successes=F.count_if(F.col("outcome") == 1),
        brier=F.avg((F.col("score") - F.col("outcome")) ** 2),
    )
    auc = None
    if 0 < labelled.metrics["successes"] < labelled.count:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="outcome"
        )
        auc = evaluator.evaluate(labelled.rows)
    labelled.discard()
    log.info("area under the ROC curve on %d later trials: %s", labelled.count, auc)
    return scored.sparkSession.range(1, numPartitions=1).select(
        F.lit(labelled.count).cast("long").alias("trials"),
        F.lit(labelled.metrics["successes"]).cast("long").alias("successes"),
        F.lit(labelled.metrics["brier"]).cast("double").alias("brier_score"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )


def score_candidates(
    graph: Graph, labels: DataFrame, cutoff: datetime.date, folder: str
) -> DataFrame:
    """Train on trials reported before ``cutoff`` and score every repurposing candidate.

    Writes the ``model`` and ``scores`` to ``folder``. The saved model is reloaded for scoring.
    """
    regulation = Regulation.of(graph).materialized()
    paths = GenePaths.of(graph.edges)
    training_labels = labels.filter(F.col("reported_on") < cutoff)
    train(trial_features(paths, regulation, training_labels), f"{folder}/model")
    model = LogisticRegressionModel.load(f"{folder}/model")
    scores = candidate_features(paths, regulation).select(
        *PAIR_KEY, predict_probability(model).alias("score")
    )
    return publish(scores, f"{folder}/scores")
