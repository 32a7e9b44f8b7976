"""Parse delimited files of raw game data from scrapers and API exports into typed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludolake.functions.payloads import flatten_schema
from ludolake.operators.delimited import parse_files
from ludolake.operators.shape import as_struct
from ludolake.sources.inputs import SCHEMAS

# The field separator of each raw input that is delivered as files.
SEPARATORS = {
    "studio_rows": ",",
    "player_counts": ",",
    "store_scrape": "\t",
    "store_details": ",",
    "usage_stats": ",",
}

# The sort key for delivered records, which have no seq column.
FILE_ORDER = "file_name string, file_id bigint, pos int"


def parse_delivered_records(files: DataFrame, source: str) -> DataFrame:
    """Parse one source's files into records with exported_at, the `FILE_ORDER` columns and a column per leaf field."""
    schema = StructType(
        [
            field
            for field in flatten_schema(as_struct(SCHEMAS[source]))
            if field.name != "seq"
        ]
    )
    source_files = files.filter(F.col("source") == source)
    return parse_files(
        source_files,
        schema,
        ["exported_at", "file_name", "file_id"],
        SEPARATORS[source],
    )
