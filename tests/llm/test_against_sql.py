"""Compare reports with their reference SQL on test data plus edge-case and duplicate texts."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows
from tillhouse.llm import queries
from tillhouse.sql_specs import load_sql_spec

TEXT_COLUMNS = {"documents": "text", "pages": "html", "benchmark": "text"}


@pytest.fixture(scope="module")
def folder(small_data, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for table_name, text_col in TEXT_COLUMNS.items():
        source = pq.read_table(f"{small_data}/{table_name}.parquet")
        id_col = source.column_names[0]
        edge_case_rows = [
            {id_col: 10_000 + i, text_col: row[1]}
            for i, row in enumerate(EDGE_CASE_ROWS)
        ]
        combined = pa.concat_tables(
            [source, pa.Table.from_pylist(edge_case_rows, source.schema)]
        )
        pq.write_table(combined, corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_passages, "repeated_passages"),
        (queries.benchmark_overlap, "benchmark_overlap"),
        (queries.document_quality, "document_measures"),
        (queries.archived_pages, "archived_pages"),
    ],
)
def test_report_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as conn:
        for table_name in TEXT_COLUMNS:
            conn.sql(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
            )
        expected = conn.sql(load_sql_spec(statement)).to_arrow_table()
    assert_same_rows(
        query(spark, folder).select(expected.column_names).toArrow(), expected
    )
