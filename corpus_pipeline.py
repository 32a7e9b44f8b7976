"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve the input columns. Rows with a null `doc_id` are dropped. Null and empty texts are never treated
as duplicates, so they are kept unless classified as toxic, and are packed as a single end-of-document token. Texts
are never truncated, empty input produces empty output, and extra columns pass through regardless of their names.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludolake.llm.corpus import limit_arrow_batch_size
from ludolake.llm.decontamination import find_contamination
from ludolake.llm.jaccard_join import jaccard_join
from ludolake.llm.line_dedup import dedupe_lines
from ludolake.llm.packing import pack_pieces
from ludolake.llm.queries import (
    SEQUENCE_TOKENS,
    classify_toxicity,
    read_table,
    build_sequence_pieces,
)
from ludolake.operators.skew import broadcast_if_small
from ludolake.runtime import materialize_as_parquet
from ludolake.session import build_session


def _exclude_rejected_docs(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    with limit_arrow_batch_size(docs.sparkSession):
        rejected_ids = broadcast_if_small(
            materialize_as_parquet(rejected_docs.select("doc_id"), "rejected")
        )
    return docs_with_id.join(
        rejected_ids, docs_with_id["doc_id"] == rejected_ids["doc_id"], "anti"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled `documents` table in `sf_dir`.

    Rows that share a `doc_id` are dropped together.
    """
    predictions = classify_toxicity(
        docs,
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "labels"),
    )
    return _exclude_rejected_docs(docs, predictions.filter("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, drop documents whose lines were all removed, and update `n_chars` where the text changed."""
    removed_count = F.col("n_exact") + F.col("n_near")
    doc = F.col("doc")
    if "n_chars" in docs.columns:
        length = F.length("doc.text").cast(docs.schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars", F.when(removed_count > 0, length).otherwise(F.col("doc.n_chars"))
        )
    deduped_docs = dedupe_lines(docs).filter(
        (removed_count == 0) | (removed_count < F.col("n_lines"))
    )
    return deduped_docs.select(F.inline(F.array(doc)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each near-duplicate cluster. All rows with that id are kept."""
    return _exclude_rejected_docs(docs, jaccard_join(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the `benchmark` table in `sf_dir`. Rows that share a `doc_id` are dropped together."""
    return _exclude_rejected_docs(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "size(hit_words) > 0"
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row. Each piece has its token `ids`, a `sequence_id` and its `offset` in that sequence."""
    with limit_arrow_batch_size(spark):
        return pack_pieces(build_sequence_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit("usage: corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER")
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
