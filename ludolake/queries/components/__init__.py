"""Principal component analysis (PCA) of games, labelled by genre, release year and media success."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ludolake.plans import tables
from ludolake.plans.components import (
    BY_GENRE,
    BY_MEDIA,
    BY_YEAR,
    STUDIES,
    ComponentAnalysis,
    Study,
    feature_rows,
    game_features,
    label_counts,
)
from ludolake.plans.derived import read_tables
from ludolake.runtime import concurrently, make_scratch_path
from ludolake.sources.zone import Zone


def _read_features_and_streams(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    *feature_sources, streams = read_tables(
        spark, folder, tables.GAMES, tables.MOVIES, tables.SERIES, tables.STREAMS
    )
    return game_features(*feature_sources), streams


def _build_component_analysis(
    spark: SparkSession, folder: str, studies: Sequence[Study] = STUDIES
) -> ComponentAnalysis:
    return ComponentAnalysis(*_read_features_and_streams(spark, folder), studies)


def pca_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 24 numeric features and the labels, with one row per game and stream observation."""
    return feature_rows(*_read_features_and_streams(spark, folder))


def pca_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count games and rows per label. These counts determine which labels a study excludes."""
    return label_counts(*_read_features_and_streams(spark, folder))


def pca_feature_scaling(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the standardized rows to `target` and return imputation and scaling parameters per study and feature."""
    analysis = _build_component_analysis(spark, folder)
    zone = Zone(spark, target or make_scratch_path(spark, "features"))
    concurrently(
        spark,
        *(
            partial(zone.replace, study.name, analysis.z_scores(study))
            for study in STUDIES
        )
    )
    return analysis.scaling


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature loadings on the first six principal components of each study."""
    return _build_component_analysis(spark, folder).loadings()


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the explained variance ratios of the first six principal components of each study."""
    return _build_component_analysis(spark, folder).explained_variance()


def pca_scores_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Project each row of the genre study onto the first two principal components."""
    return _build_component_analysis(spark, folder, [BY_GENRE]).scores(BY_GENRE)


def pca_scores_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Project each row of the release year study onto the first two principal components."""
    return _build_component_analysis(spark, folder, [BY_YEAR]).scores(BY_YEAR)


def pca_scores_by_media(spark: SparkSession, folder: str) -> DataFrame:
    """Project each row of the media success study onto the first two principal components."""
    return _build_component_analysis(spark, folder, [BY_MEDIA]).scores(BY_MEDIA)
