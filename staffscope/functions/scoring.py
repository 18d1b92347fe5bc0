"""Psychometric scoring expressions.

Big Five raw scores become T-scores on trait norms and then normal
percentiles; PsyCap dimensions combine into a composite with two category
schemes; Holland interest scores give a three-letter code; Dark Tetrad traits
average into a composite.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.functions.numeric import round_half_up, round_like_python
from staffscope.functions.payload import HOLLAND_LETTERS

# Default population norms (mean, standard deviation) per Big Five trait.
DEFAULT_NORMS: dict[str, tuple[float, float]] = {
    "openness": (3.5, 0.6),
    "conscientiousness": (3.8, 0.6),
    "extraversion": (3.4, 0.7),
    "agreeableness": (3.6, 0.6),
    "neuroticism": (2.8, 0.8),
}

# PsyCap category cut-offs used when loading facts, and the stricter ones of
# the warehouse's SQL function.
PSYCAP_APP_BANDS = (3.5, 4.5)
PSYCAP_DB_BANDS = (4.0, 5.0)
STRENGTH_FROM = 5.0
AVERAGE_FROM = 4.0

# The T-score at which 100 * Phi((T - 50) / 10) reaches k + 0.5, for k = 0..99.
# A percentile is the number of these cut points at or below the T-score,
# which equals round(100 * Phi((T - 50) / 10)) without a CDF function.
PERCENTILE_CUTS = [50.0 + 10.0 * NormalDist().inv_cdf((k + 0.5) / 100.0) for k in range(100)]


def t_score_unrounded(raw: Column, mean, std) -> Column:
    mean_c = mean if isinstance(mean, Column) else F.lit(float(mean))
    std_c = std if isinstance(std, Column) else F.lit(float(std))
    return ((raw - mean_c) / std_c) * F.lit(10.0) + F.lit(50.0)


def t_score(raw: Column, mean, std) -> Column:
    """T = ((x - mean) / std) * 10 + 50 rounded like Python; 50 when std is 0."""
    std_c = std if isinstance(std, Column) else F.lit(float(std))
    mean_c = mean if isinstance(mean, Column) else F.lit(float(mean))
    scored = round_like_python(t_score_unrounded(raw, mean_c, std_c), 2)
    return (F.when(raw.isNull() | mean_c.isNull() | std_c.isNull(), F.lit(None).cast("double"))
            .when(std_c == 0, F.lit(50.0))
            .otherwise(scored))


# Abramowitz and Stegun 26.2.17: Phi(z) for z >= 0 is
# 1 - phi(z) * (b1 t + b2 t^2 + b3 t^3 + b4 t^4 + b5 t^5), t = 1 / (1 + p z),
# with absolute error below 7.5e-8.
NORMAL_CDF_P = 0.2316419
NORMAL_CDF_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def _normal_cdf_estimate(z: Column) -> Column:
    az = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(NORMAL_CDF_P) * az)
    poly = F.lit(NORMAL_CDF_B[4])
    for b in reversed(NORMAL_CDF_B[:4]):
        poly = poly * t + F.lit(b)
    upper_tail = F.exp(-az * az / F.lit(2.0)) / F.lit(2.5066282746310002) * poly * t
    return F.when(z >= 0, F.lit(1.0) - upper_tail).otherwise(upper_tail)


def percentile_estimate(t: Column) -> Column:
    """round(100 * Phi((T - 50) / 10)) from the estimate of Phi, within one of exact."""
    estimate = F.rint(F.lit(100.0) * _normal_cdf_estimate((t - F.lit(50.0)) / F.lit(10.0))).cast("int")
    return F.least(F.greatest(estimate, F.lit(0)), F.lit(len(PERCENTILE_CUTS)))


def exact_percentile(t: Column, estimate: Column) -> Column:
    """The number of cut points at or below T, corrected from an estimate within one."""
    cuts = F.lit(PERCENTILE_CUTS)
    n = len(PERCENTILE_CUTS)
    exact = (F.when((estimate > 0) & (t < F.get(cuts, estimate - 1)), estimate - 1)
             .when((estimate < n) & (t >= F.get(cuts, estimate)), estimate + 1)
             .otherwise(estimate))
    return F.when(t.isNotNull(), exact.cast("int"))


def with_percentiles(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Add ``out`` = nearest integer to 100 * Phi((T - 50) / 10) for each (T column, out) pair.

    The exact answer is the number of cut points at or below T.  A close
    estimate of Phi gives it to within one, and comparing T with the two
    neighbouring cut points makes it exact.  The estimate is its own
    projection so the correction reads it as a column rather than
    recomputing it, which keeps the generated code small.
    """
    staged = df.select("*", *[percentile_estimate(F.col(t)).alias(f"_est_{out}") for t, out in pairs])
    return staged.select(*df.columns, *[exact_percentile(F.col(t), F.col(f"_est_{out}")).alias(out)
                                        for t, out in pairs])


def normal_percentile(t: Column) -> Column:
    """Single-expression form of the percentile, for one value in a projection."""
    return exact_percentile(t, percentile_estimate(t))


def psycap_composite(hope: Column, efficacy: Column, resilience: Column, optimism: Column) -> Column:
    """Mean of the four dimensions, summed in that order, rounded like Python."""
    return round_like_python((hope + efficacy + resilience + optimism) / F.lit(4.0), 2)


def psycap_category(composite: Column, cuts=PSYCAP_APP_BANDS) -> Column:
    """Low below the first cut, Medium below the second, else High; NULL stays NULL."""
    low, high = cuts
    return (F.when(composite.isNull(), F.lit(None).cast("string"))
            .when(composite < F.lit(low), "Low")
            .when(composite < F.lit(high), "Medium")
            .otherwise("High"))


def psycap_db_category(composite: Column, cuts=PSYCAP_DB_BANDS) -> Column:
    """High from the upper cut, Medium from the lower, else Low (NULL too)."""
    low, high = cuts
    return (F.when(composite >= F.lit(high), "High")
            .when(composite >= F.lit(low), "Medium")
            .otherwise("Low"))


def strength_level(score: Column) -> Column:
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score >= F.lit(STRENGTH_FROM), "Strength")
            .when(score >= F.lit(AVERAGE_FROM), "Average")
            .otherwise("Weakness"))


def scale_valid(values: list[Column], low: float, high: float) -> Column:
    cond = F.lit(True)
    for v in values:
        cond = cond & v.between(F.lit(low), F.lit(high))
    return F.coalesce(cond, F.lit(False))


def holland_letters(scores: list[Column]) -> Column:
    """Letters ordered by score, highest first; ties keep the RIASEC order.

    Returns an array of six letters; elements 0-2 are the code.
    """
    entries = F.array(*[
        F.struct((-s).alias("neg_score"), F.lit(i).alias("pos"), F.lit(letter).alias("letter"))
        for i, (s, letter) in enumerate(zip(scores, HOLLAND_LETTERS))
    ])
    return F.transform(F.array_sort(entries), lambda e: e["letter"])


def mean_rounded(values: list[Column], places: int = 2) -> Column:
    total = values[0]
    for v in values[1:]:
        total = total + v
    return round_half_up(total / F.lit(float(len(values))), places)
