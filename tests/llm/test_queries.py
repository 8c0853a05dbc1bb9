"""Test that jobs match their reference SQL and that the rest of the library does not import the llm package."""

import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

import kithwork
from kithwork.llm import queries, queries_sql
from kithwork.llm.__main__ import main
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (
            queries.documents_without_boilerplate,
            queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE,
        ),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["boilerplate", "embeddings"],
)
def test_job_matches_reference_sql(spark, medium_data, job, sql):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{medium_data}/{table}.parquet'")
        expected = pa.table(conn.sql(sql))
    result_df = job(spark, medium_data)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, expected)


def test_core_library_does_not_import_llm_package():
    package_root = Path(kithwork.__file__).parent
    for path in set(package_root.rglob("*.py")) - set(
        (package_root / "llm").rglob("*.py")
    ):
        assert not re.search(r"\bllm\b|corpus_pipeline", path.read_text()), path


def test_job_runs_from_cli(spark, small_data, output):
    main(["page_texts", "--data", small_data, "--save-table", str(output)])
    assert_rows(spark.read.parquet(str(output)), queries.page_texts(spark, small_data))
