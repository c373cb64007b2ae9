"""Jobs whose result SQL can state exactly, compared with DuckDB on real tables."""

import pytest

from compare import duck, normalized, spark_rows
from trawl.plans import crawl_jobs, queue_jobs

CASES = [
    ("read_url_queue", crawl_jobs.read_url_queue, crawl_jobs.READ_URL_QUEUE_SQL),
    ("decode_url_messages", crawl_jobs.decode_url_messages, crawl_jobs.DECODE_URL_MESSAGES_SQL),
    ("classify_responses", crawl_jobs.classify_responses, crawl_jobs.CLASSIFY_RESPONSES_SQL),
    ("decode_results", crawl_jobs.decode_results, crawl_jobs.DECODE_RESULTS_SQL),
    ("upsert_pages", crawl_jobs.upsert_pages, crawl_jobs.UPSERT_PAGES_SQL),
    ("store_results", crawl_jobs.store_results, crawl_jobs.UPSERT_PAGES_SQL),
    ("page_table_as_of", crawl_jobs.page_table_as_of, crawl_jobs.PAGE_TABLE_AS_OF_SQL),
    ("store_content", crawl_jobs.store_content, crawl_jobs.STORE_CONTENT_SQL),
    ("filter_unseen_content", crawl_jobs.filter_unseen_content,
     crawl_jobs.FILTER_UNSEEN_CONTENT_SQL),
    ("queue_metrics", queue_jobs.queue_metrics, queue_jobs.QUEUE_METRICS_SQL),
    ("queue_lag_by_partition", queue_jobs.queue_lag_by_partition,
     queue_jobs.QUEUE_LAG_BY_PARTITION_SQL),
    ("queue_key_skew", queue_jobs.queue_key_skew, queue_jobs.QUEUE_KEY_SKEW_SQL),
    ("redelivered_messages", queue_jobs.redelivered_messages, queue_jobs.REDELIVERED_MESSAGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_its_sql(spark, data_root, scale, name, job, sql):
    folder = f"{data_root}/{scale}"
    got = normalized(spark_rows(job(spark, folder)))
    want = normalized(duck(folder, sql))
    assert len(got) == len(want)
    assert got == want
