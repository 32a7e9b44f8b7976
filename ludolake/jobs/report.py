"""The analysts' complete market study and source report, published as one set of tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ludolake.operators.shape import union_labelled
from ludolake.plans import tables
from ludolake.plans.components import STUDIES, ComponentAnalysis, game_features
from ludolake.queries import audience, profiles, revenue
from ludolake.runtime import concurrently
from ludolake.sources.lake import Lake, Pinned
from ludolake.sources.zone import Draft, Zone

_STUDIES_AND_PROFILES = (
    revenue.analysis_frame,
    revenue.revenue_by_genre,
    revenue.revenue_over_time,
    revenue.media_effect_groups,
    revenue.media_effect_t_test,
    revenue.revenue_histograms,
    revenue.log_revenue_qq_points,
    revenue.log_revenue_normality,
    revenue.revenue_estimate_comparison,
    audience.audience_points,
    audience.audience_box_stats,
    audience.audience_mean_interval,
    profiles.measure_pair_density,
    profiles.source_missing_profile,
    profiles.source_numeric_summary,
    profiles.source_text_summary,
    profiles.source_top_categories,
    profiles.reconcile_review_counts,
    profiles.rating_measure_histograms,
    profiles.media_histograms,
    profiles.media_box_stats,
)
_INPUT_TABLES = (
    *tables.GAME_SOURCES,
    tables.GAMES,
    tables.STUDIOS,
    tables.MOVIES,
    tables.SERIES,
    tables.STREAMS,
)


def _draft_components(lake: Pinned, report: Zone) -> list[Draft]:
    """All five tables come from one fit of the three studies."""
    featured = game_features(*lake.read_all(tables.GAMES, tables.MOVIES, tables.SERIES))
    analysis = ComponentAnalysis(featured, lake.read(tables.STREAMS))
    results = {
        "pca_loadings": analysis.loadings(),
        "pca_explained_variance": analysis.explained_variance(),
    }
    results |= {
        f"pca_scores_by_{study.name}": analysis.scores(study) for study in STUDIES
    }
    return concurrently(
        lake.spark, *(partial(report.draft, *result) for result in results.items())
    )


def _size(rows: DataFrame) -> DataFrame:
    nulls = " + ".join(f"count_if(`{name}` IS NULL)" for name in rows.columns)
    return rows.selectExpr("count(*) AS row_count", f"{nulls} AS null_cells")


def publish_report(spark: SparkSession, lake: str, target: str) -> DataFrame:
    """Replace all 26 result tables of the market study from the stored lake, in one step.

    They all describe the lake as it was at the start, even if it is loaded meanwhile. A failed or stopped run leaves
    the earlier report. Returns per table_name the row_count and null_cells, as read back.
    """
    cleaned = Pinned(Lake(spark, lake), *_INPUT_TABLES)
    report = Zone(spark, target)

    def draft(query: Callable[..., DataFrame]) -> Draft:
        return report.draft(query.__name__, query(spark, cleaned))

    components, *others = concurrently(
        spark,
        partial(_draft_components, cleaned, report),
        *(partial(draft, query) for query in _STUDIES_AND_PROFILES),
    )
    drafts = [*others, *components]
    report.publish_together(drafts)
    return union_labelled(
        {each.name: _size(each.rows) for each in drafts}, "table_name"
    )
