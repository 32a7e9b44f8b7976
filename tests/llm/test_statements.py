"""Compare queries with their reference SQL on the corpus, extended with edge-case rows and near-duplicates."""

import duckdb
import pytest

from ludolake.llm import queries, statements
from tests.expected import assert_same_rows

EDGE_CASE_ROWS_SQL = {
    "documents": "SELECT * FROM (VALUES (-1, NULL), (-2, ''), (-3, 'Zq, xv!'), (-4, 'zq, XV!')) AS t(doc_id, text)",
    "benchmark": "SELECT * FROM (VALUES (-1, NULL), (-2, 'zq xv'), (-10, 'XV')) AS t(item_id, text)",
    "embeddings": """
        SELECT -1 - vec_id AS vec_id, label, embedding[:-2] || [if(vec_id < 40, 0, NULL)::FLOAT] AS embedding
        FROM given WHERE vec_id < 50""",
    # Synthetic conversation turns.
    "conversations": """
        SELECT * FROM (VALUES (-1, NULL, 'user', NULL), (-1, 0, NULL, '<|im_end|>'), (-2, 0, 'assistant', 'é😀'))
        AS t(conv_id, turn, role, text)""",
}


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_duplicates,
        queries.benchmark_contamination,
        queries.deduplicated_passages,
        queries.similar_documents,
        queries.benchmark_rankings,
        queries.formatted_conversations,
    ],
)
def test_query_matches_reference_sql(spark, corpus, tmp_path, query):
    connection = duckdb.connect()
    for name, edge_case_sql in EDGE_CASE_ROWS_SQL.items():
        union_sql = f"WITH given AS (FROM '{corpus}/{name}.parquet') FROM given UNION ALL BY NAME {edge_case_sql}"
        connection.execute(
            f"CREATE TABLE {name} AS {union_sql}; COPY {name} TO '{tmp_path}/{name}.parquet'"
        )
    expected = connection.sql(
        getattr(statements, query.__name__.upper())
    ).to_arrow_table()
    result_df = query(spark, str(tmp_path))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
