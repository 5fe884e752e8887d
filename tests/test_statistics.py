"""Check tail probabilities against exact integer arithmetic."""

from math import comb

import pytest
from pyspark.sql import functions as F

from medlattice.functions.statistics import MIN_PROBABILITY, hypergeometric_tail
from tests.samples import create_df

# Each case is (hits, draws, successes in the population, population size). Covers typical
# values, probability 1, tiny probabilities, underflow, and hit counts far below the mean.
CASES = [
    (2, 3, 4, 10),
    (2, 2, 2, 2),
    (5, 8, 7, 10),
    (3, 21, 22, 50),
    (2, 12, 40, 14_000),
    (60, 70, 80, 14_000),
    (400, 400, 400, 100_000),
    (2, 1_500, 3_000, 6_000),
    (790, 1_500, 3_000, 6_000),
    (3, 20, 50, 5_000_000),
    (3, 20, 50, 10**12),
]


def exact_hypergeometric_tail(hits, draws, successes, population):
    outcomes = range(hits, min(draws, successes) + 1)
    tail_count = sum(
        comb(successes, k) * comb(population - successes, draws - k) for k in outcomes
    )
    tail = tail_count / comb(population, draws)
    return tail if tail >= MIN_PROBABILITY else 0.0


def test_hypergeometric_tail(spark):
    cases_df = create_df(
        spark, CASES, "hits long, draws long, marked long, universe long"
    )
    result_df = cases_df.select("*", hypergeometric_tail(*map(F.col, cases_df.columns)))
    for *case, actual in result_df.collect():
        assert actual == pytest.approx(
            exact_hypergeometric_tail(*case), rel=1e-9, abs=0
        ), case
