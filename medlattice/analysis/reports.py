"""Generate text reports for user requests."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.analysis.profiles import disease_profiles
from medlattice.analysis.repurposing import candidate_names
from medlattice.functions.arrays import comma_separated, empty_if_null, sorted_list
from medlattice.graph import Graph
from medlattice.sources.results import publish

log = logging.getLogger(__name__)

# Supported values of a request's ``question`` column.
PROFILE = "profile"
CANDIDATES = "candidates"

# Report templates.
PROFILE_TEXT = (
    "Disease Name: %s\n\n"
    "Treating Drugs:\n%s\n"
    "Palliative Drugs:\n%s\n"
    "Causing Genes:\n%s\n\n"
    "Disease Locations:\n%s\n"
)
UNKNOWN_NAME = "Unknown"
NO_PROFILE_TEXT = "No results found for this disease ID.\n"
CANDIDATES_HEADING = "Compounds that can treat the new disease:\n\n"
NO_CANDIDATES_TEXT = "No compounds found for this disease.\n"


def has_disease_id() -> Column:
    """Return true for requests whose ``disease_id`` is neither null nor empty."""
    return F.coalesce(F.col("disease_id") != "", F.lit(False))


def display_name() -> Column:
    """Return a profile's ``disease_name``, defaulting to ``UNKNOWN_NAME`` if null."""
    return F.coalesce("disease_name", F.lit(UNKNOWN_NAME))


def profile_text() -> Column:
    """Format a disease profile as text. Empty sections keep their headings."""

    def format_drug_line(column: str) -> Column:
        line = F.concat(comma_separated(column), F.lit("\n"))
        return F.when(F.size(column) > 0, line).otherwise("")

    return F.format_string(
        PROFILE_TEXT,
        display_name(),
        format_drug_line("treating_drugs"),
        format_drug_line("palliative_drugs"),
        comma_separated("causing_genes"),
        comma_separated("disease_locations"),
    )


def profile_reports(graph: Graph, ids: DataFrame) -> DataFrame:
    """Return ``(disease_id, found, report)`` for a DataFrame of distinct ``disease_id``."""
    profile_texts = disease_profiles(graph, ids).select(
        "disease_id", profile_text().alias("text")
    )
    return ids.join(profile_texts, "disease_id", "left").select(
        "disease_id",
        F.isnotnull("text").alias("found"),
        F.coalesce("text", F.lit(NO_PROFILE_TEXT)).alias("report"),
    )


def candidate_reports(graph: Graph, ids: DataFrame) -> DataFrame:
    """Return ``(disease_id, name_count, report)`` for a DataFrame of distinct ``disease_id``."""
    candidates = candidate_names(graph, ids)
    name_lists = candidates.groupBy("disease_id").agg(
        sorted_list("compound").alias("names")
    )
    name_count = F.size(empty_if_null("names")).cast("long")
    text = F.concat(F.lit(CANDIDATES_HEADING), comma_separated("names"))
    return ids.join(name_lists, "disease_id", "left").select(
        "disease_id",
        name_count.alias("name_count"),
        F.when(name_count > 0, text).otherwise(NO_CANDIDATES_TEXT).alias("report"),
    )


REPORTS = {PROFILE: profile_reports, CANDIDATES: candidate_reports}


@dataclass(frozen=True)
class ReportResults:
    """Published reports, one per disease id, and requests rejected for a missing disease id."""

    reports: DataFrame
    rejected: DataFrame


def process_requests(
    graph: Graph, requests: DataFrame, question: str, output_dir: str
) -> ReportResults:
    """Process requests for ``question``; write ``reports`` and ``rejected`` to ``output_dir``."""
    matching_requests = requests.filter(F.col("question") == question)
    rejected = publish(
        matching_requests.filter(~has_disease_id()).distinct(), f"{output_dir}/rejected"
    )
    if rejected_count := rejected.count():
        log.warning(
            "rejected %d %s request(s) without a disease id", rejected_count, question
        )
    ids = matching_requests.filter(has_disease_id()).select("disease_id").distinct()
    return ReportResults(
        publish(REPORTS[question](graph, ids), f"{output_dir}/reports"), rejected
    )
