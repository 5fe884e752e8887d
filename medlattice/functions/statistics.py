"""Probability functions that are not built into Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PROBABILITY = 1e-300

_MAX_EXACT_FACTORIAL = 20


def _stirling_correction(n: Column) -> Column:
    x = n.cast("double")
    return 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)


def _log_factorial(n: Column) -> Column:
    """Compute ln(n!), exactly if n! fits in a long and with Stirling's series otherwise."""
    series = (
        (n + 0.5) * F.log(n) - n + math.log(2 * math.pi) / 2 + _stirling_correction(n)
    )
    exact = F.log(F.factorial(n.cast("int")))
    return F.when(n <= _MAX_EXACT_FACTORIAL, exact).otherwise(series)


def _sum_log_permutations(*pairs: tuple[Column, Column]) -> Column:
    """Sum ln(n! / (n - k)!) over pairs (n, k).

    For large n - k the two series are subtracted symbolically: their values are so close that
    subtracting them as doubles would cause catastrophic cancellation.
    """

    def add_log_permutation(acc: Column, pair: Column) -> Column:
        n, k = pair[0], pair[1]
        n_minus_k = n - k
        corrections = _stirling_correction(n) - _stirling_correction(n_minus_k)
        series = k * F.log(n) - (n_minus_k + 0.5) * F.log1p(-k / n) - k + corrections
        direct = _log_factorial(n) - _log_factorial(n_minus_k)
        return acc + F.when(n_minus_k <= _MAX_EXACT_FACTORIAL, direct).otherwise(series)

    return F.aggregate(
        F.array(*(F.array(*pair) for pair in pairs)), F.lit(0.0), add_log_permutation
    )


def hypergeometric_tail(
    observed: Column, draws: Column, successes: Column, population: Column
) -> Column:
    """Compute the hypergeometric upper tail probability, P(X >= ``observed``).

    X is the number of successes in ``draws`` draws without replacement from ``population`` items,
    of which ``successes`` count as a success. ``observed`` must be a possible outcome.

    Terms are computed in log space, each from the previous one, to preserve precision in small
    tails. The sum covers only outcomes close enough to the mean for their probabilities not to
    underflow a double (by Bernstein's inequality), which limits the number of terms for large
    sets. Results below ``MIN_PROBABILITY`` are returned as 0.
    """
    mean = draws * (successes / population)
    max_deviation = 40 * F.sqrt(mean) + 600
    k_min = F.greatest(observed, F.floor(mean - max_deviation))
    k_max = F.greatest(k_min, F.least(draws, successes, F.ceil(mean + max_deviation)))
    failures_minus_draws = population - successes - draws
    failure_pair = population - successes, draws - k_min
    log_numerator = _sum_log_permutations(
        (draws, k_min), (successes, k_min), failure_pair
    )
    log_first_term = log_numerator - _sum_log_permutations(
        (k_min, k_min), (population, draws)
    )

    def add_term(state: Column, k: Column) -> Column:
        next_ratio = ((successes - k) / (k + 1)) * (
            (draws - k) / (failures_minus_draws + k + 1)
        )
        return F.struct(
            (state["total"] + F.exp(state["log_term"])).alias("total"),
            (state["log_term"] + F.log(next_ratio)).alias("log_term"),
        )

    def clamp_probability(state: Column) -> Column:
        total = F.least(state["total"], F.lit(1.0))
        return F.when(total < MIN_PROBABILITY, 0.0).otherwise(total)

    initial_state = F.struct(
        F.lit(0.0).alias("total"), log_first_term.alias("log_term")
    )
    return F.aggregate(
        F.sequence(k_min, k_max), initial_state, add_term, clamp_probability
    )
