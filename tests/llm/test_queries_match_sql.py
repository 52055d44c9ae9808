import duckdb
import pytest

from larder.llm import queries, queries_sql
from tests.support import assert_same_rows, sample_data_dir, to_tuples

STATEMENTS = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.embedding_duplicates: queries_sql.EMBEDDING_COMPONENTS,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, query):
    data_dir = sample_data_dir("sf0.01")
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        expected = conn.sql(STATEMENTS[query]).to_arrow_table()
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(to_tuples(result_df), to_tuples(expected))
