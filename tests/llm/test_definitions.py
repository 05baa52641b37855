"""Test that corpus queries expressible in plain SQL match their SQL definitions."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from plantkpi.definitions import load_sql_definitions
from plantkpi.llm import queries
from tests.comparing import assert_same_rows

# Query name -> (input table, SQL for the duplicates, near-duplicates and edge cases appended to its sample data).
CASES = {
    "archived_pages": (
        "pages",
        "SELECT -1 - page_id AS page_id, [html, NULL, '', 'short'][1 + page_id % 4] AS html FROM given",
    ),
    "near_duplicate_documents": (
        "documents",
        "SELECT -1 - doc_id AS doc_id, [text || ' x', NULL, ' ', 'One', 'one'][1 + doc_id % 5] AS text FROM given",
    ),
    "near_duplicate_vectors": (
        "embeddings",
        """SELECT -1 - vec_id AS vec_id, label,
                  [embedding, [x * 1.1 + 0.001 FOR x IN embedding], [0], [1, NULL], NULL][1 + vec_id % 5] AS embedding
           FROM given""",
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql_definition(spark, sample_dir, tmp_path, name):
    table_name, extra_rows_sql = CASES[name]
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(sample_dir, f"{table_name}.parquet"))
        ).create_view("given")
        connection.sql(
            f"CREATE TABLE {table_name} AS FROM given UNION ALL BY NAME {extra_rows_sql}"
        )
        connection.table(table_name).write_parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
        expected = pa.table(connection.sql(load_sql_definitions()[name]))
    assert_same_rows(getattr(queries, name)(spark, str(tmp_path)), expected)
