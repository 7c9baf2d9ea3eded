import pytest

from moodmill.llm import jobs, jobs_sql

SQL_BY_JOB = {
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_HITS_SQL,
    jobs.repeated_passages: jobs_sql.SUBSTRING_DEDUP_SQL,
    jobs.embedding_neighbours: jobs_sql.TOP_INNER_PRODUCTS_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, sample, job):
    sample.assert_gives(job(spark, sample.folder), SQL_BY_JOB[job])
