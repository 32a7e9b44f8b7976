"""Principal component analysis (PCA) of games, with one row per game and stream observation.

All features except viewer_count are constant within a game. Each study is therefore fitted on one weighted row
per game, using only observation counts. The result is the same as fitting on the expanded rows.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.functions.dates import date_parts
from ludolake.functions.flags import is_one_of
from ludolake.operators.features import (
    ScalingParams,
    get_retained_scales,
    compute_scaling_table,
    standardize,
)
from ludolake.operators.pca import Component, covariance, principal_components
from ludolake.operators.shape import create_local_df, melt, union_all
from ludolake.operators.skew import (
    explode_repeat_counts,
    split_repeat_counts,
    join_to_many,
    lookup_join,
)
from ludolake.plans.media import with_chosen_media
from ludolake.plans.streams import join_streams
from ludolake.runtime import checkpointed, concurrently

VIEWERS = "viewer_count"
FEATURES = (
    "total_ratings",
    "positivity",
    "metacritic_score",
    "total_nr_recommendations",
    "initial_price",
    "required_age",
    "revenue_thirdparty",
    "revenue_reviews",
    "revenue_owners",
    "has_another_developer",
    "has_publisher",
    "has_dlc",
    "owners_estimate",
    "average_playtime_forever",
    "average_playtime_2weeks",
    "median_playtime_forever",
    "median_playtime_2weeks",
    "ccu",
    "media_vote_average",
    "media_vote_count",
    "media_popularity",
    VIEWERS,
    "release_year",
    "release_month",
)
GAME_FEATURES = tuple(feature for feature in FEATURES if feature != VIEWERS)
COMPONENTS = 6


@dataclass(frozen=True)
class Study:
    """A PCA over the rows whose `label` is neither null nor excluded. The label is never used as a feature."""

    name: str
    label: str
    excluded: tuple = ()

    @property
    def features(self) -> list[str]:
        """The study's candidate features."""
        return [feature for feature in FEATURES if feature != self.label]

    def has_row(self) -> Column:
        """Return a predicate that matches the study's rows."""
        return F.isnotnull(self.label) & ~is_one_of(F.col(self.label), self.excluded)


# The three studies and their excluded labels.
BY_GENRE = Study(
    "genre",
    "genre1",
    (
        "Animation & Modeling",
        "Audio Production",
        "Design & Illustration",
        "Utilities",
        "Gore",
        "Massively Multiplayer",
        "Free to Play",
    ),
)
BY_YEAR = Study(
    "year", "release_year", (1997, 1998, 1999, 2000, 2002, 2003, 2004, 2005)
)
BY_MEDIA = Study("media", "has_successful_media")
STUDIES = (BY_GENRE, BY_YEAR, BY_MEDIA)


def game_features(games: DataFrame, movies: DataFrame, series: DataFrame) -> DataFrame:
    """Return app_id, title, the labels and the `GAME_FEATURES` for each game."""
    enriched = with_chosen_media(games, movies, series).withColumns(
        date_parts(F.col("release_date"), "release")
    )
    return enriched.select(
        "app_id", "title", "genre1", "has_successful_media", *GAME_FEATURES
    )


def feature_rows(features_df: DataFrame, streams: DataFrame) -> DataFrame:
    """Cast the `game_features` to doubles and left join the viewer_count of each stream observation."""
    as_doubles = features_df.withColumns(
        {feature: F.col(feature).cast("double") for feature in GAME_FEATURES}
    )
    joined = join_streams(as_doubles, streams, how="left").withColumn(
        VIEWERS, F.col(VIEWERS).cast("double")
    )
    return joined.select("app_id", "genre1", "has_successful_media", *FEATURES)


def _count_viewer_observations(streams: DataFrame) -> DataFrame:
    """Count `observations` per title and viewer count, which is all the stream data that the studies need."""
    return streams.groupBy(F.col("game_name").alias("title"), VIEWERS).agg(
        F.count("*").alias("observations")
    )


def _with_viewer_totals(
    features_df: DataFrame, observation_counts: DataFrame
) -> DataFrame:
    """Add each game's number of feature `rows`, and the count and sum of its non-null viewer counts."""
    viewer_totals = observation_counts.groupBy("title").agg(
        F.sum("observations").alias("rows"),
        F.sum(F.when(F.isnotnull(VIEWERS), F.col("observations"))).alias(
            "counted_rows"
        ),
        F.sum(F.col(VIEWERS).cast("double") * F.col("observations")).alias(
            "counted_viewers"
        ),
    )
    return features_df.join(viewer_totals, "title", "left").fillna(
        {"rows": 1, "counted_rows": 0, "counted_viewers": 0}
    )


def label_counts(
    features_df: DataFrame, streams: DataFrame, studies: Sequence[Study] = STUDIES
) -> DataFrame:
    """Count games and feature rows per study and label (cast to string), flagging excluded labels."""
    labels = F.array(
        *(
            F.struct(
                F.lit(study.name).alias("study"),
                F.col(study.label).cast("string").alias("label"),
                (~study.has_row()).alias("is_excluded"),
            )
            for study in studies
        )
    )
    labelled = (
        _with_viewer_totals(features_df, _count_viewer_observations(streams))
        .select(F.inline(labels), "rows")
        .dropna()
    )
    return labelled.groupBy("study", "label", "is_excluded").agg(
        F.count("*").alias("game_count"), F.sum("rows").alias("row_count")
    )


class ComponentAnalysis:
    """PCA scaling, components and scores per study, computed from `game_features` and one scan of the streams."""

    def __init__(
        self,
        features_df: DataFrame,
        streams: DataFrame,
        studies: Sequence[Study] = STUDIES,
    ):
        self.counted = checkpointed(_count_viewer_observations(streams))
        self.studies = studies
        study_names = F.array_remove(
            F.array(
                *(
                    F.when(study.has_row(), study.name).otherwise("")
                    for study in studies
                )
            ),
            "",
        )
        self.games = checkpointed(
            _with_viewer_totals(features_df, self.counted).withColumn(
                "studies", study_names
            )
        )

    @cached_property
    def scaling(self) -> DataFrame:
        """The scaling parameters from `compute_scaling_table`, with one row per study and feature."""
        spark = self.games.sparkSession
        games = self.games.withColumn("study", F.explode("studies"))
        observation_counts = lookup_join(
            self.counted.dropna(),
            self.games.select("title", "studies"),
            "title",
            "inner",
        )
        viewers = union_all(
            observation_counts.selectExpr(
                "explode(studies) AS study",
                f"double({VIEWERS}) AS value",
                "observations AS rows",
            ),
            games.selectExpr("study", "rows - counted_rows AS rows").filter("rows > 0"),
        )
        study_features = [
            (study.name, feature)
            for study in self.studies
            for feature in study.features
        ]
        feature_values = union_all(
            melt(games, GAME_FEATURES, "double", "feature", keep=["study", "rows"]),
            viewers.withColumn("feature", F.lit(VIEWERS)),
            create_local_df(spark, study_features, "study string, feature string"),
        )
        is_study_feature = F.concat_ws(" ", "study", "feature").isin(
            [" ".join(pair) for pair in study_features]
        )
        return checkpointed(
            compute_scaling_table(feature_values, ["study", "feature"], "rows").filter(
                is_study_feature
            )
        )

    @cached_property
    def _scales(self) -> dict[Study, dict[str, ScalingParams]]:
        rows = self.scaling.collect()
        return {
            study: get_retained_scales(row for row in rows if row.study == study.name)
            for study in self.studies
        }

    @cached_property
    def components(self) -> dict[Study, list[Component]]:
        """The top principal components of each study; empty for a study with zero variance."""
        fit_tasks = [
            partial(self._fit, study, scales) for study, scales in self._scales.items()
        ]
        return dict(
            zip(self._scales, concurrently(self.games.sparkSession, *fit_tasks))
        )

    def _fit(self, study: Study, scales: dict[str, ScalingParams]) -> list[Component]:
        if not scales:
            return []
        games = self._members(study)
        if VIEWERS in scales:
            imputed_viewers = (F.col("rows") - F.col("counted_rows")) * scales[
                VIEWERS
            ].median
            games = games.withColumn(
                VIEWERS, (F.col("counted_viewers") + imputed_viewers) / F.col("rows")
            )
        cov_matrix = covariance(
            standardize(games, scales, keep=["rows"]), list(scales), "rows"
        )
        # The mean viewer count per game gives the exact covariance with every other feature, but not the variance
        # of viewer_count itself. Set the diagonal directly: a z-score has variance 1 unless its feature is constant.
        np.fill_diagonal(
            cov_matrix, [float(scale.stddev > 0) for scale in scales.values()]
        )
        return principal_components(cov_matrix, list(scales), COMPONENTS)

    def _members(self, study: Study) -> DataFrame:
        return self.games.filter(F.array_contains("studies", study.name))

    @cached_property
    def _portions(self) -> DataFrame:
        return checkpointed(split_repeat_counts(self.counted, "observations"))

    def _with_viewers(self, games: DataFrame) -> DataFrame:
        """Expand games to one row per observation with its viewer count. A game with no observations keeps one row."""
        return explode_repeat_counts(
            join_to_many(games, self._portions, "title", [VIEWERS], "left")
        )

    def _numbered_components(self) -> Iterable[tuple[Study, int, Component]]:
        for study, components in self.components.items():
            yield from (
                (study, number, component)
                for number, component in enumerate(components, start=1)
            )

    def z_scores(self, study: Study) -> DataFrame:
        """Return the study's rows with app_id, the unscaled `viewers`, the label and each retained feature's z-score."""
        expanded = self._with_viewers(self._members(study))
        return standardize(
            expanded,
            self._scales[study],
            keep=["app_id", f"{VIEWERS} AS viewers", study.label],
        )

    def loadings(self) -> DataFrame:
        """Return the loadings, with one row per study, component and retained feature."""
        rows = [
            (study.name, number, feature, loading)
            for study, number, component in self._numbered_components()
            for feature, loading in component.loadings.items()
        ]
        schema = "study string, component int, feature string, loading double"
        return create_local_df(self.games.sparkSession, rows, schema)

    def explained_variance(self) -> DataFrame:
        """Return the individual and cumulative explained variance ratios per study and component."""

        def get_cumulative_ratio(study: Study, num_components: int) -> float:
            return min(
                sum(
                    component.variance_ratio
                    for component in self.components[study][:num_components]
                ),
                1.0,
            )

        rows = [
            (
                study.name,
                number,
                component.variance_ratio,
                get_cumulative_ratio(study, number),
            )
            for study, number, component in self._numbered_components()
        ]
        schema = "study string, component int, variance_ratio double, cumulative_ratio double"
        return create_local_df(self.games.sparkSession, rows, schema)

    def scores(self, study: Study) -> DataFrame:
        """Project the study's rows onto the first two components, pc1 and pc2; empty if there are no components.

        The game-level part of each score is computed once per game, before the join to its observations.
        """
        top_components = dict(zip(("pc1", "pc2"), self.components[study]))
        scales = self._scales[study]
        game_scales = {
            feature: scale for feature, scale in scales.items() if feature != VIEWERS
        }
        viewer_scales = {
            feature: scale for feature, scale in scales.items() if feature == VIEWERS
        }
        study_games = self._members(study).filter(F.lit(bool(top_components)))
        game_scores = standardize(
            study_games, game_scales, keep=["app_id", "title", study.label]
        ).select(
            "app_id",
            "title",
            study.label,
            *(
                (
                    top_components[pc].score(game_scales)
                    if pc in top_components
                    else F.expr("double(NULL)")
                ).alias(pc)
                for pc in ("pc1", "pc2")
            ),
        )
        passthrough_columns = [
            "app_id",
            f"{VIEWERS} AS viewers",
            study.label,
            "pc1",
            "pc2",
        ]
        expanded = standardize(
            self._with_viewers(game_scores), viewer_scales, passthrough_columns
        )
        scored = expanded.withColumns(
            {
                pc: F.col(pc) + component.score(viewer_scales)
                for pc, component in top_components.items()
            }
        )
        return scored.drop(VIEWERS).withColumnRenamed("viewers", VIEWERS)
