"""Raw zone queries over landed API responses and scraped pages."""

from pyspark.sql import DataFrame, SparkSession

from ludolake.jobs import raw_zone, scraping
from ludolake.plans import deliveries, landed, scraped, streams
from ludolake.runtime import make_scratch_path
from ludolake.sources.inputs import InputFolder


def response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the requests that succeeded, failed or returned no usable response, per source and run."""
    return landed.response_outcomes(InputFolder(spark, folder).read("api_responses"))


def app_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return all games in the usage index and the store app list for each run."""
    return raw_zone.publish_app_lists(spark, folder, make_scratch_path(spark, "raw"))


def usage_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Publish usage API records from all runs to the raw zone and return them."""
    return raw_zone.publish_usage(spark, folder, make_scratch_path(spark, "raw"))


def details_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Publish flattened store API records from all runs to the raw zone and return them."""
    return raw_zone.publish_details(spark, folder, make_scratch_path(spark, "raw"))


def flatten_whole_records(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all usage and store record fields into key-value pairs and publish them with the wide-format files."""
    return raw_zone.publish_whole_records(
        spark, folder, make_scratch_path(spark, "raw")
    )


def media_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Publish movies and series from the latest run to the raw zone and return them."""
    return raw_zone.publish_media(spark, folder, make_scratch_path(spark, "raw"))


def stream_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stream master from all landed poll files and return it."""
    return raw_zone.publish_streams(spark, folder, make_scratch_path(spark, "raw"))


def top_games_by_poll(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranking of the most watched games for each poll."""
    return landed.top_games(InputFolder(spark, folder).read("api_responses"))


def top_streams_per_game(spark: SparkSession, folder: str) -> DataFrame:
    """Sample each poll by quota: the 100 most viewed streams for the top game and 25 for each of the next 18."""
    return streams.sample_by_quota(
        InputFolder(spark, folder).read("stream_polls"),
        top_games_by_poll(spark, folder),
    )


def store_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the search results from the store listing pages."""
    return scraped.listing_rows(InputFolder(spark, folder).read("scraped_pages"))


def store_page_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the labelled fields and review metrics from each game's store page."""
    return scraped.game_page_facts(InputFolder(spark, folder).read("scraped_pages"))


def revenue_page_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the revenue amount from each page of the statistics site."""
    return scraped.revenue_amounts(InputFolder(spark, folder).read("scraped_pages"))


def scrape_studio_list(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the commercial and indie studio lists, publish the result to the raw zone and return it."""
    return scraping.publish_studio_list(spark, folder, make_scratch_path(spark, "raw"))


def scrape_store_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Publish store listings with their page details and third-party revenue to the raw zone and return them."""
    return scraping.publish_store_catalog(
        spark, folder, make_scratch_path(spark, "raw")
    )


def merge_studio_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile a newly scraped studio list with the flat-file list, showing which rows are in both or only one."""
    inputs = InputFolder(spark, folder)
    scraped_studios = scraped.studio_list(
        scraped.studio_table_rows(inputs.read("studio_pages"))
    )
    return scraped.merge_studio_lists(scraped_studios, inputs.read("studio_rows"))


def read_details_export(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all store API export files into typed records, each with its source file and position in that file."""
    records = deliveries.parse_delivered_records(
        InputFolder(spark, folder).read("game_files"), "store_details"
    )
    return records.drop("exported_at", "file_name")
