"""Parse stored web pages and publish the scraped data to the raw zone."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.plans import scraped
from ludolake.runtime import checkpointed, concurrently
from ludolake.sources.formats import CSV, TSV
from ludolake.sources.inputs import InputFolder
from ludolake.sources.zone import Zone

MERGED_STUDIO_LIST = "studio_list/merged"
STORE_CATALOG = "store_catalog"


def publish_studio_list(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the commercial list, the indie list, their rejected rows and both lists merged by studio name.

    Returns the merged list.
    """
    zone = Zone(spark, target)
    table_rows_df = checkpointed(
        scraped.studio_table_rows(InputFolder(spark, source).read("scraped_pages"))
    )
    studios_df = scraped.studio_list(table_rows_df)
    outputs = {
        MERGED_STUDIO_LIST: studios_df.orderBy(
            F.asc_nulls_last("developer_name"), "page_id", "row_no"
        ),
        "studio_list/rejected": table_rows_df.filter("reason IS NOT NULL").select(
            "page_id", "row_no", "cells", "reason"
        ),
        **{
            f"studio_list/{kind}": studios_df.filter(F.col("developer_type") == kind)
            for kind in scraped.STUDIO_KINDS
        },
    }
    merged_df, *_ = concurrently(
        spark, *(partial(zone.replace, name, df, CSV) for name, df in outputs.items())
    )
    return merged_df


def publish_store_catalog(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the store's game catalog as TSV, including review metrics and third-party revenue."""
    catalog_df = scraped.store_catalog(InputFolder(spark, source).read("scraped_pages"))
    return Zone(spark, target).replace(STORE_CATALOG, catalog_df, TSV)
