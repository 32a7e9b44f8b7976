"""Test each stage on targeted and edge-case rows, and the full pipeline on the corpus. The documents are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ludolake.llm.embedding_dedup import dedupe_embeddings
from ludolake.llm.queries import read_table
from ludolake.llm.substring_dedup import dedupe_substrings
from tests.expected import assert_same_rows
from tests.llm.samples import generate_text, perturb_text, with_conflicting_columns
from tests.test_scale import inject_first_attempt_failures

STAGES = dict(corpus_pipeline.STAGES)
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC, COPY, NEAR_COPY, LEAK, QUOTING = range(10, 15)


@pytest.fixture(scope="module")
def docs(table, corpus):
    original = generate_text(1, 200)
    question = pq.read_table(f"{corpus}/benchmark.parquet")["text"][0].as_py()
    texts = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, original),
        (3, original),
        (4, generate_text(2, 50_000)),
        (TOXIC, f"{generate_text(3, 40)} you stupid idiot, pathetic worthless scum"),
        (COPY, original),
        (NEAR_COPY, perturb_text(original, 2, 0)),
        (LEAK, f"{generate_text(4, 50)} {question}"),
        (QUOTING, f"{generate_text(5, 200)}\n{original}!"),
    ]
    return with_conflicting_columns(
        table(
            DOCUMENT_SCHEMA,
            *((doc_id, text, None, None, len(text or "")) for doc_id, text in texts),
        )
    )


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("toxicity", [TOXIC]),
        ("line_dedup", [COPY]),
        ("jaccard_join", [COPY, NEAR_COPY]),
        ("decontamination", [LEAK]),
    ],
)
def test_filter_stage_drops_only_expected_documents(
    spark, corpus, docs, stage, dropped
):
    result_df = STAGES[stage](spark, docs, corpus)
    expected_df = docs.filter(~F.col("doc_id").isin(dropped))
    if stage == "line_dedup":
        remaining_text = F.when(F.col("doc_id") == QUOTING, generate_text(5, 200))
        expected_df = expected_df.withColumns(
            {
                "text": F.coalesce(remaining_text, "text"),
                "n_chars": F.nvl(F.length(remaining_text), "n_chars"),
            }
        )
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(result_df, expected_df)


def test_packing_includes_all_rows_with_non_null_id(spark, corpus, docs):
    pieces = STAGES["packing"](spark, docs, corpus).collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        [1, 2, 3, 3, 4, *range(10, 15)]
    )
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 4096
        for row in pieces
    )


@pytest.mark.parametrize("stage", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, table, corpus, stage):
    assert STAGES[stage](spark, table(DOCUMENT_SCHEMA), corpus).collect() == []


def test_pipeline_packs_most_documents_without_duplicates(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    packed_df = docs_df.join(corpus_pipeline.run(spark, corpus), "doc_id", "semi")
    assert (
        0.6 * docs_df.count()
        < packed_df.count()
        == packed_df.select("text").distinct().count()
    )
    labels_df = packed_df.join(read_table(spark, corpus, "labels"), "doc_id")
    assert labels_df.agg(F.avg("toxic")).first()[0] < 0.03


@pytest.mark.parametrize(
    "operator", ["line_dedup", "jaccard_join", "packing", "substrings", "embeddings"]
)
def test_task_retries_do_not_change_results(spark, corpus, docs, operator):
    def apply_operator(df):
        if operator == "embeddings":
            vectors_df = df.selectExpr(
                "doc_id AS vec_id",
                "array(n_chars % 7 - 3D, n_chars % 5 - 2D) AS embedding",
            )
            return dedupe_embeddings(vectors_df, 0.9)
        return (
            dedupe_substrings(df)
            if operator == "substrings"
            else STAGES[operator](spark, df, corpus)
        )

    assert_same_rows(
        apply_operator(inject_first_attempt_failures(docs.coalesce(2))),
        apply_operator(docs),
    )
