"""Warehouse queries. They use the lake in the given folder or, if it holds raw inputs, load a lake first."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ludolake.jobs import chain, export, report
from ludolake.jobs.cleaned_zone import LakeLoader
from ludolake.plans import tables
from ludolake.runtime import make_scratch_path
from ludolake.sources.lake import Lake


def _build_temp_lake(
    spark: SparkSession, folder: str, load_fn: Callable = LakeLoader.load_relations
) -> str:
    if Lake(spark, folder).has(tables.GAMES):
        return folder
    lake_path = make_scratch_path(spark, "lake")
    load_fn(LakeLoader.between(spark, folder, lake_path))
    return lake_path


def landed_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the landed responses, pages and flat files, and return each view's row count."""
    return chain.landed_to_views(spark, folder, make_scratch_path(spark, "chain"))


def analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the 26 analysis report tables from the lake, and return the row and null counts of each."""
    lake_path = _build_temp_lake(spark, folder, LakeLoader.load_everything)
    return report.publish_report(spark, lake_path, make_scratch_path(spark, "report"))
