"""Two-sample comparisons and normality tests."""

import math
from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.distributions import (
    normal_quantile,
    normal_upper_tail,
    student_t_p_value,
)
from ludolake.operators.ranking import number_rows
from ludolake.operators.shape import create_local_df, union_all
from ludolake.operators.summaries import describe

SIDES = ("false", "true")

# Polynomial coefficients, lowest power first, from Royston (1995), "Remark AS R94: The W-test for normality".
_OUTER_WEIGHT_CORRECTIONS = (
    (0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056),
    (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
_SMALL_SAMPLE_GAMMA = (-2.273, 0.459)
_SMALL_SAMPLE_MEAN = (0.544, -0.39978, 0.025054, -6.714e-4)
_SMALL_SAMPLE_LOG_SPREAD = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_SAMPLE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_SAMPLE_LOG_SPREAD = (-0.4803, -0.082676, 0.0030302)
_SMALL_SAMPLE_MAX_N = 11
_P_VALUE_MAX_N = 5000


def compare_groups(
    df: DataFrame, column: str, flag: str, stages: Mapping[str, Column]
) -> DataFrame:
    """Compare the false and true groups of `flag`, returning one row per stage (a named row filter).

    Reports each group's n, mean, sample stddev and exact median. Mean and median differences are computed as true
    minus false and rounded half to even.
    """
    stage = F.explode(
        F.array(*(F.when(condition, name) for name, condition in stages.items()))
    )
    all_groups_df = create_local_df(
        df.sparkSession,
        [(name, side) for name in stages for side in (False, True)],
        "stage string, side boolean",
    )
    staged_df = union_all(
        df.select(stage.alias("stage"), F.col(flag).alias("side"), column),
        all_groups_df,
    )
    stats_df = (
        describe(staged_df, ["stage", "side"], column)
        .groupBy("stage")
        .agg(
            *(
                F.expr(
                    f"max({statistic}) FILTER (WHERE side = {side}) AS {statistic}_{side}"
                )
                for statistic in ("n", "mean", "stddev", "median")
                for side in SIDES
            )
        )
    )
    # Round to 6 decimals first so that floating-point error does not move an exact .5 to either side.
    return stats_df.selectExpr(
        "*",
        *(
            f"bround(round({name}_true - {name}_false, 6)) AS {name}_difference"
            for name in ("mean", "median")
        ),
    )


def t_test(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Run a two-sided pooled t-test on the groups of `flag` (false minus true), returning a single row.

    The row also includes each group's n, mean and population variance, and the variance ratio (true over false)
    for checking the equal-variance assumption. Undefined statistics are null.
    """
    stats_df = df.selectExpr(
        *(
            f"{function}(`{column}`) FILTER (WHERE `{flag}` = {side}) AS {name}_{side}"
            for name, function in (
                ("n", "count"),
                ("mean", "avg"),
                ("variance", "var_pop"),
            )
            for side in SIDES
        )
    )
    dof = F.expr(
        "CASE WHEN least(n_false, n_true) > 0 AND n_false + n_true > 2 THEN n_false + n_true - 2 END"
    )
    pooled_variance = F.expr("n_false * variance_false + n_true * variance_true") / dof
    standard_error = F.sqrt(
        pooled_variance * F.expr("try_divide(1, n_false) + try_divide(1, n_true)")
    )
    return stats_df.withColumns(
        {
            "variance_ratio": F.try_divide("variance_true", "variance_false"),
            "t_statistic": F.try_divide(
                F.col("mean_false") - F.col("mean_true"), standard_error
            ),
            "degrees_of_freedom": dof,
        }
    ).withColumn(
        "p_value", student_t_p_value(F.col("t_statistic"), F.col("degrees_of_freedom"))
    )


def qq_points(df: DataFrame, column: str, tie_breaker: str) -> DataFrame:
    """Return the rows that have a value, with their ascending rank `place` and normal_quantile at place / (n + 1)."""
    ranked_df, n = number_rows(df.dropna(subset=[column]), [column, tie_breaker])
    probabilities_df = ranked_df.withColumn("normal_quantile", F.col("place") / (n + 1))
    return probabilities_df.withColumn(
        "normal_quantile", normal_quantile(F.col("normal_quantile"))
    )


def _evaluate_polynomial(x: float, coefficients: Sequence[float]) -> float:
    return sum(coefficient * x**power for power, coefficient in enumerate(coefficients))


def _expected_probability(rank: Column | int, n: int) -> Column | float:
    return (rank - 0.375) / (n + 0.25)


def _shapiro_w(n: int) -> Column:
    """Compute W from a row of aggregates, correcting the outermost weights and rescaling the rest for unit norm."""
    if n == 3:
        weighted_sum = math.sqrt(0.5) * F.col("span_1")
    else:
        outer_sum, outer_norm_sq = F.lit(0.0), F.lit(0.0)
        inner_sum = F.col("score_products")
        inner_norm_sq = F.col("score_squares")
        for rank, correction in enumerate(
            _OUTER_WEIGHT_CORRECTIONS[: 2 if n > 5 else 1], start=1
        ):
            score = -NormalDist().inv_cdf(_expected_probability(rank, n))
            weight = score / F.sqrt("score_squares") + _evaluate_polynomial(
                n**-0.5, correction
            )
            span = F.col(f"span_{rank}")
            outer_sum = outer_sum + weight * span
            outer_norm_sq = outer_norm_sq + 2 * weight**2
            inner_sum = inner_sum - score * span
            inner_norm_sq = inner_norm_sq - 2 * score**2
        weighted_sum = outer_sum + inner_sum * F.sqrt(
            (1 - outer_norm_sq) / inner_norm_sq
        )
    return F.when(
        F.col("span_1") > 0,
        F.least(weighted_sum**2 / F.col("squared_deviations"), F.lit(1.0)),
    )


def _shapiro_p_value(w: Column, n: int) -> Column:
    if n == 3:
        return F.when(w > 0.75, 6 / math.pi * F.asin(F.sqrt(w)) - 2).when(
            w.isNotNull(), 0.0
        )
    if n <= _SMALL_SAMPLE_MAX_N:
        transformed = -F.log(_evaluate_polynomial(n, _SMALL_SAMPLE_GAMMA) - F.log1p(-w))
        mean = _evaluate_polynomial(n, _SMALL_SAMPLE_MEAN)
        log_stddev = _evaluate_polynomial(n, _SMALL_SAMPLE_LOG_SPREAD)
    else:
        transformed = F.log1p(-w)
        mean, log_stddev = (
            _evaluate_polynomial(math.log(n), coeffs)
            for coeffs in (_LARGE_SAMPLE_MEAN, _LARGE_SAMPLE_LOG_SPREAD)
        )
    return F.when(w == 1, 1.0).otherwise(
        normal_upper_tail((transformed - mean) / math.exp(log_stddev))
    )


def shapiro_wilk(df: DataFrame, column: str, tie_breaker: str) -> DataFrame:
    """Run the Shapiro-Wilk test on all values, returning a single row with n, the statistic w and its p_value.

    Both w and p_value require at least three values that are not all equal. The p-value approximation is valid up to
    5000 values; beyond that it is null. `tie_breaker` names a unique column, which lets ties spread across tasks.
    """
    ranked_df, n = number_rows(
        df.select(column, tie_breaker).dropna(subset=[column]), [column, tie_breaker]
    )
    scored_df = ranked_df.select(
        "place",
        F.col(column).cast("double").alias("x"),
        _expected_probability(F.col("place"), n).alias("probability"),
    ).withColumn("score", normal_quantile(F.col("probability")))
    sums_df = scored_df.selectExpr(
        "count(*) AS n",
        "count(*) * var_pop(x) AS squared_deviations",
        "count(*) * covar_pop(score, x) AS score_products",
        "sum(score * score) AS score_squares",
        "max(x) - min(x) AS span_1",
        f"max(x) FILTER (WHERE place < {n}) - min(x) FILTER (WHERE place > 1) AS span_2",
    )
    null_double = F.lit(None).cast("double")
    result_df = sums_df.select(
        "n", (_shapiro_w(n) if n >= 3 else null_double).alias("w")
    )
    has_p_value = 3 <= n <= _P_VALUE_MAX_N
    return result_df.withColumn(
        "p_value", _shapiro_p_value(F.col("w"), n) if has_p_value else null_double
    )
