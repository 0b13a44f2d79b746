import pytest

from loadcast.llm import queries, queries_sql
from tests.comparison import assert_same_rows
from tests.llm.corpora import run_sql

SQL_BY_QUERY = {
    queries.content_sort_dedup: queries_sql.EXACT_DUPLICATES_SQL,
    queries.warc_archive: queries_sql.ARCHIVED_PAGES_SQL,
    queries.lsh_forest_join: queries_sql.SIMILARITY_CLUSTERS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(query(spark, sample_dir), run_sql(sample_dir, SQL_BY_QUERY[query]))
