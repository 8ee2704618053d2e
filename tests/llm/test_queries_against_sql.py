"""Test corpus queries against their reference SQL."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faultcast.llm import queries, queries_sql
from tests.helpers import assert_same_rows, run_sql
from tests.llm import plain
from tests.llm.test_urls import EDGE_CASE_URLS

SQL_BY_QUERY = {
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    texts = plain.EDGE_CASE_TEXTS * 2
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS}),
        data_dir / "pages.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("tables", ["corpus", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))
