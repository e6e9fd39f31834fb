import duckdb
import pytest

from panelcast.llm import queries, queries_sql
from tests.llm.corpus import sort_rows, collect_sorted_tuples


@pytest.mark.parametrize(
    "name", ["near_duplicates", "benchmark_contamination", "nearest_vectors"]
)
def test_query_matches_reference_sql(spark, small_tables, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_tables}/{table}.parquet'"
            )
        cursor = connection.execute(getattr(queries_sql, name.upper()))
        expected_columns = [column[0] for column in cursor.description]
        expected_rows = cursor.fetchall()
    result_df = getattr(queries, name)(spark, small_tables)
    assert result_df.columns == expected_columns
    assert collect_sorted_tuples(result_df) == sort_rows(expected_rows)
