"""Document table helpers shared by all operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.llm.arrays import CHUNK_BYTES
from ludolake.runtime import session_settings


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, sanitized `text` and any extra columns, dropping rows with a null id."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text"), *extra_cols
    )


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash of the columns, for joining or grouping without shuffling the full values."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the Arrow batch size for actions run in this context, to reduce memory use outside the JVM heap."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": CHUNK_BYTES}
    )
