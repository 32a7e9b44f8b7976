"""Test statistical operators against NumPy and published examples, with groups that span several partitions."""

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ludolake.operators.binning import histograms, pair_density
from ludolake.operators.bootstrap import bootstrap_mean_ci
from ludolake.operators.features import (
    ScalingParams,
    get_retained_scales,
    compute_scaling_table,
    standardize,
)
from ludolake.operators.inference import compare_groups, shapiro_wilk, t_test
from ludolake.operators.pca import covariance, principal_components
from ludolake.operators.shape import melt
from ludolake.operators.summaries import approximate_quartiles, box_stats, describe
from tests import brute_statistics
from tests.expected import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def fit_scales(df, features: list[str]) -> dict[str, ScalingParams]:
    return get_retained_scales(
        compute_scaling_table(
            melt(df, features, "double", "feature"), ["feature"]
        ).collect()
    )


def test_weighted_summaries_match_repeated_rows(table):
    rng = np.random.default_rng(0)
    groups = {
        "wide": rng.lognormal(size=700),
        "narrow": 1e9 + rng.integers(0, 1000, 400),
        "ties": rng.integers(0, 3, 300),
        "pair": np.array([-1, 4]),
    }
    rows = [
        (name, float(value), int(rng.integers(1, 9)))
        for name, values in groups.items()
        for value in values
    ]
    expected = []
    for name in groups:
        values = np.array(
            [
                value
                for group, value, weight in rows
                if group == name
                for _ in range(weight)
            ]
        )
        quantiles = dict(
            zip(
                ("min_value", "q1", "median", "q3", "max_value"),
                np.quantile(values, np.arange(5) / 4),
            )
        )
        moments = {
            "mean": values.mean(),
            "stddev": values.std(ddof=1),
            "total": values.sum(),
        }
        expected.append(
            {"name": name, "n": len(values), "missing": 0, **quantiles, **moments}
        )
    assert_same_rows(
        describe(table("name string, x double, w int", *rows), ["name"], "x", "w"),
        expected,
    )


def test_describe_handles_degenerate_groups(table):
    df = table(
        "name string, x decimal(20,2)",
        *[("same", Decimal("0.10"))] * 3,
        ("none", None),
        (None, Decimal(1))
    )
    summaries = {row.name: row for row in describe(df, ["name"], "x").collect()}
    assert summaries.keys() == {"same", "none"}
    assert (
        summaries["same"].mean,
        summaries["same"].stddev,
        summaries["same"].total,
    ) == (0.1, 0, Decimal("0.30"))
    assert tuple(summaries["none"]) == ("none", 0, *[None] * 8, 1)


def test_box_plot_whiskers_are_bounded_by_fences_and_quartiles(table):
    df = table(
        "name string, x int",
        *(("a", x) for x in (1, 2, 3, 10, None)),
        *(("b", x) for x in (0, 3, 4, 5, 8))
    )
    stats_df = box_stats(df, ["name"], "x").select(
        "name", "q1", "q3", "whisker_low", "whisker_high", "outlier_count"
    )
    assert sorted(map(tuple, stats_df.collect())) == [
        ("a", 1.75, 4.75, 1, 4.75, 1),
        ("b", 3, 5, 0, 8, 0),
    ]


def test_histogram_edges(table):
    df = table(
        "a double, same int, none int",
        (0.0, 7, None),
        (0.3, 7, None),
        (0.9, None, None),
    )
    bins = (
        histograms(df, {"a": 3, "same": 2, "none": 5})
        .orderBy("series", "bin")
        .collect()
    )
    assert [(row.series, row.value_count) for row in bins] == [
        ("a", 1),
        ("a", 1),
        ("a", 1),
        ("same", 0),
        ("same", 2),
    ]
    assert [(row.lower_edge, row.upper_edge) for row in bins[3:]] == [
        (6.5, 7),
        (7, 7.5),
    ]


@pytest.mark.parametrize("constant", [4e12, -1e300])
def test_histogram_pads_constant_range_by_half_unit_at_any_magnitude(table, constant):
    bins = histograms(table("a double", (constant,)), {"a": 4}).orderBy("bin").collect()
    assert (bins[0].lower_edge, bins[-1].upper_edge) == (constant - 0.5, constant + 0.5)
    assert [row.value_count for row in bins] == [0, 0, 1, 0]


def test_approximate_quartiles_preserve_bigint_precision(table):
    large = 2**53 + 1
    df = table(
        "key string, value bigint",
        ("lone", large),
        *(("mixed", value) for value in (-large, 5, 2**63 - 2))
    )
    assert sorted(approximate_quartiles(df, ["key"], "value").collect()) == [
        ("lone", 1, *[large] * 5),
        ("mixed", 3, -large, -large, 5, 2**63 - 2, 2**63 - 2),
    ]


def test_pair_density_bins_each_column_over_its_full_range(table):
    df = table("a int, b int, none int", (0, 0, None), (4, 1, None), (10, None, None))
    density_df = pair_density(df, [("a", "b"), ("a", "none")], bins=2)
    assert sorted(map(tuple, density_df.collect())) == [
        ("a", "b", 1, 1, 1),
        ("a", "b", 1, 2, 1),
    ]


def test_group_differences_round_half_to_even(table):
    df = table("x double, flag boolean", (1.0, False), (3.5, True))
    result = compare_groups(
        df, "x", "flag", {"both": F.lit(True), "one": F.col("x") < 2}
    )
    assert sorted(result.select("stage", "n_true", "mean_difference").collect()) == [
        ("both", 1, 2),
        ("one", 0, None),
    ]


@pytest.mark.parametrize(
    "false, true", [([1, 2, 3], [2, 4, 6]), ([1], [2]), ([1, 1], [2]), ([], [1, 2, 3])]
)
def test_t_test(table, false, true):
    df = table(
        "x int, flag boolean",
        *((x, False) for x in false),
        *((x, True) for x in true),
        (9, None)
    )
    assert_same_rows(
        t_test(df, "x", "flag"), [brute_statistics.t_test(false, true)], tolerance=1e-13
    )


def test_shapiro_wilk_matches_published_example(table):
    """Check the Shapiro and Wilk (1965) example, for which Royston's approximation gives W = 0.7888, p = 0.0067."""
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    result = shapiro_wilk(
        table("id int, x int", *enumerate(weights)), "x", "id"
    ).first()
    assert (round(result.w, 4), round(result.p_value, 4)) == (0.7888, 0.0067)


@pytest.mark.parametrize("n", [2, 3, 4, 5, 6, 12, 5000, 5001])
def test_shapiro_wilk_matches_reference_across_sample_sizes(table, n):
    values = np.random.default_rng(n).normal(15, 2, n).round(1).tolist()
    result = shapiro_wilk(
        table("id int, x double", *enumerate([*values, None])), "x", "id"
    )
    assert_same_rows(result, [brute_statistics.shapiro_wilk(values)])


def test_shapiro_wilk_returns_null_for_zero_variance(table):
    assert tuple(
        shapiro_wilk(table("id int, x int", *enumerate([4] * 9)), "x", "id").first()
    ) == (9, None, None)


def test_bootstrap_depends_on_seed_but_not_partitioning(spark):
    input_df = spark.range(3000).selectExpr(
        "string(id % 2) AS name", "id * id % 101 AS x"
    )
    baseline, repartitioned, reseeded = (
        sorted(bootstrap_mean_ci(df, "name", "x", seed=seed).collect())
        for df, seed in ((input_df, 0), (input_df.repartition(5), 0), (input_df, 1))
    )
    assert baseline == repartitioned != reseeded


def test_scaling_imputes_median_and_drops_unusable_features(table):
    df = table(
        "gappy int, same double, flag boolean, none int, endless double",
        (1, 0.1, True, None, math.inf),
        (3, 0.1, False, None, 1.0),
        (None, 0.1, None, None, 2.0),
    )
    scales = fit_scales(df, df.columns)
    assert list(scales) == ["flag", "gappy", "same"]
    assert scales["gappy"] == pytest.approx(ScalingParams(2, 2, math.sqrt(2 / 3)))
    z = math.sqrt(1.5)
    assert np.array(standardize(df, scales).collect()) == pytest.approx(
        np.array([[z, -z, 0], [-z, z, 0], [0, 0, 0]])
    )


def test_pca_matches_singular_value_decomposition(spark):
    rng = np.random.default_rng(3)
    pandas_df = pd.DataFrame(
        rng.normal(size=(200, 7)) @ rng.normal(size=(7, 7)), columns=list("abcdefg")
    )
    df = spark.createDataFrame(pandas_df)
    z_scores = standardize(df, fit_scales(df, df.columns))
    components = principal_components(covariance(z_scores, df.columns), df.columns, 6)
    loadings, ratios, scores = brute_statistics.principal_components(pandas_df)
    assert pd.DataFrame([pc.loadings for pc in components]).to_numpy() == pytest.approx(
        loadings.to_numpy()
    )
    assert [pc.variance_ratio for pc in components] == pytest.approx(ratios)
    assert [
        row[0] for row in z_scores.select(components[0].score()).collect()
    ] == pytest.approx(scores[:, 0])


def test_pca_breaks_loading_sign_ties_by_feature_name():
    [component] = principal_components(np.array([[1, -0.5], [-0.5, 1]]), ["b", "a"], 1)
    assert component.loadings["a"] > 0 > component.loadings["b"]
