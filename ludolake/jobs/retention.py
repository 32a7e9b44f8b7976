"""Find table versions that are eligible for expiration. The jobs never delete anything themselves."""

from pyspark.sql import DataFrame, SparkSession

from ludolake.operators.shape import create_local_df
from ludolake.plans import tables
from ludolake.sources.zone import Zone


def list_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table_name and path of each lake or warehouse table version that new readers no longer use."""
    zone = Zone(spark, folder)
    table_names = [table.name for table in (*tables.CLEANED_ZONE, tables.FACT_SHEET)]
    versions = [(name, path) for name in table_names for path in zone.superseded(name)]
    return create_local_df(spark, versions, "table_name string, path string")
