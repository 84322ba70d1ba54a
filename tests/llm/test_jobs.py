import duckdb
import pytest

from daywright.llm import jobs
from daywright.plans.catalog import get_reference_sql
from tests.compare import assert_same_table


@pytest.mark.parametrize(
    "job",
    [
        jobs.benchmark_contamination,
        jobs.line_dedup,
        jobs.near_duplicates,
        jobs.personal_data,
        jobs.warc_archive,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(get_reference_sql(job)).to_arrow_table()
    assert_same_table(job(spark, sample_dir).toArrow(), expected)
