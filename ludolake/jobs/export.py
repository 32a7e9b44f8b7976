"""Export lake and warehouse tables to a relational database for tools that cannot read Parquet."""

from collections.abc import Mapping
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.operators.shape import union_labelled
from ludolake.plans import tables
from ludolake.runtime import is_single_process, make_scratch_path
from ludolake.sources.database import CONNECTIONS, Database, primary_key
from ludolake.sources.formats import encode_nested_as_json
from ludolake.sources.lake import Lake, Table

JDBC_CONF_PREFIX = "spark.ludolake.jdbc."
JDBC_URL_KEY = f"{JDBC_CONF_PREFIX}url"


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database set in the Spark config. Single-process sessions default to embedded Derby.

    Under `JDBC_CONF_PREFIX`, `url` is the JDBC URL and `connections` is the number of tasks per table.
    All other settings, such as `driver`, `user` and `password`, are passed as connection properties.
    """
    jdbc_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_CONF_PREFIX)
    }
    properties = {
        key.removeprefix(JDBC_CONF_PREFIX): value for key, value in jdbc_conf.items()
    }
    if url := properties.pop("url", None):
        connections = int(properties.pop("connections", CONNECTIONS))
        return Database(spark, url, properties, connections)
    scheme, _, db_path, *_ = urlsplit(make_scratch_path(spark, "database"))
    if not is_single_process(spark) or scheme not in ("", "file"):
        raise RuntimeError(
            f"Set {JDBC_URL_KEY} to a database that every executor can reach."
        )
    spark.sparkContext._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{db_path}.log"
    )
    return Database(spark, f"jdbc:derby:{db_path};create=true")


def export_tables(
    database: Database, table_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Overwrite the database tables, read them back in parallel and validate them against the source data.

    Returns one row per table with rows_sent, rows_read_back and whether the checksums over all columns match.
    """

    def compute_checksum(df: DataFrame, table: Table) -> DataFrame:
        row_hash = F.xxhash64(*table.columns).cast("decimal(20,0)")
        return df.agg(
            F.count("*").alias("row_count"), F.sum(row_hash).alias("checksum")
        )

    def read_back(table: Table) -> DataFrame:
        return database.read_query(f"SELECT * FROM {table.name}", primary_key(table))

    database.replace_tables(table_dfs)
    checksum_dfs = {
        table.name: union_labelled(
            {
                "sent": compute_checksum(encode_nested_as_json(df), table),
                "read_back": compute_checksum(read_back(table), table),
            },
            "side",
        )
        for table, df in table_dfs.items()
    }
    return (
        union_labelled(checksum_dfs, "table_name")
        .groupBy("table_name")
        .agg(
            *(
                F.expr(f"max(row_count) FILTER (WHERE side = '{side}') AS rows_{side}")
                for side in ("sent", "read_back")
            ),
            F.expr(
                "min(checksum) <=> max(checksum) AND min(row_count) = max(row_count) AS content_matches"
            ),
        )
    )


def export_database(spark: SparkSession, lake: str, warehouse: str) -> DataFrame:
    """Export the lake tables and the fact table to the configured database, and validate each export."""
    table_dfs = dict(
        zip(tables.CLEANED_ZONE, Lake(spark, lake).read_all(*tables.CLEANED_ZONE))
    )
    table_dfs[tables.FACT_SHEET] = Lake(spark, warehouse).read(tables.FACT_SHEET)
    return export_tables(get_configured_database(spark), table_dfs)
