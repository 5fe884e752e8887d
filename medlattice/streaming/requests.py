"""Serving a stream of user requests from a stored graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.analysis.profiles import DISEASE_FACETS
from medlattice.analysis.reports import CANDIDATES, PROFILE, has_disease_id
from medlattice.analysis.repurposing import candidate_names
from medlattice.graph import Graph
from medlattice.operators.joins import skew_join
from medlattice.operators.neighbours import neighbour_names
from medlattice.operators.nodes import semi_join_on_kind
from medlattice.scratch import Snapshot
from medlattice.streaming.job import StreamJob
from medlattice.vocabulary import DISEASE

_QUESTION_KEY = ["question", "disease_id"]
_QUESTION_SCHEMA = "question string, disease_id string"


class RequestService(StreamJob):
    """Logs one outcome per request and stores the names that answer it.

    The answer for each ``(question, disease_id)`` is computed on the first request and cached for
    later ones, so a frequently requested disease costs no more than a rare one. Answers are stored
    as one row per name.
    """

    def __init__(self, spark: SparkSession, path: str, graph: Graph):
        super().__init__(spark, path)
        self.graph = graph
        name_schema = f"{_QUESTION_SCHEMA}, metaedge string, name string"
        self.names = self.table("names", name_schema, _QUESTION_KEY)
        self.sizes = self.table(
            "sizes", f"{_QUESTION_SCHEMA}, answer_size bigint", _QUESTION_KEY
        )
        log_schema = (
            f"request_id bigint, {_QUESTION_SCHEMA}, status string, answer_size bigint"
        )
        self.log = self.table("log", log_schema, ["request_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("request_id", *_QUESTION_KEY).dropDuplicates(
            ["request_id"]
        )

    def process(self, batch: DataFrame, tag: str) -> None:
        is_valid = has_disease_id() & F.col("question").isin(PROFILE, CANDIDATES)
        questions = batch.filter(is_valid).select(*_QUESTION_KEY).distinct()
        answerable = semi_join_on_kind(
            questions, "disease_id", self.graph.nodes, DISEASE
        )
        cache_misses = Snapshot(
            answerable.join(self.sizes.read(), _QUESTION_KEY, "left_anti")
        )
        if cache_misses.count:
            self._answer(cache_misses.rows, tag)
        status = F.when(F.isnotnull("answer_size"), "answered").when(
            is_valid, "not_found"
        )
        outcomes = skew_join(batch, self.sizes.read(), _QUESTION_KEY, "left")
        self.log.append(
            outcomes.withColumn("status", status.otherwise("rejected")), tag
        )

    def _answer(self, questions: DataFrame, tag: str) -> None:
        def get_disease_ids(question: str) -> DataFrame:
            return questions.filter(F.col("question") == question).select("disease_id")

        profiles = neighbour_names(
            self.graph, DISEASE, DISEASE_FACETS, get_disease_ids(PROFILE)
        ).select(
            F.lit(PROFILE).alias("question"),
            F.col("id").alias("disease_id"),
            "metaedge",
            "name",
        )
        candidates = candidate_names(self.graph, get_disease_ids(CANDIDATES)).select(
            F.lit(CANDIDATES).alias("question"),
            "disease_id",
            F.col("compound").alias("name"),
        )
        self.names.append(
            profiles.unionByName(candidates.dropna(), allowMissingColumns=True), tag
        )
        answers = skew_join(self.names.read(), questions, _QUESTION_KEY, "left_semi")
        answer_sizes = answers.groupBy(*_QUESTION_KEY).agg(
            F.count("*").alias("answer_size")
        )
        self.sizes.append(
            questions.join(answer_sizes, _QUESTION_KEY, "left").fillna(0), tag
        )

    def answer_to(self, request_id: int) -> DataFrame:
        """Return the names that answer a request; ``metaedge`` identifies the profile facet."""
        request = self.log.read().filter(F.col("request_id") == request_id)
        return skew_join(self.names.read(), request, _QUESTION_KEY, "left_semi")

    def result(self) -> DataFrame:
        """Return the request log as ``(request_id, status, answer_size)``.

        ``status`` is 'answered', 'not_found' or 'rejected'.
        """
        return self.log.read().drop(*_QUESTION_KEY)
