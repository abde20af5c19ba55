"""Each query that plain SQL can state is compared with its reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from sitesift import jobs
from sitesift.functions import text, urls
from sitesift.operators import analytics
from sitesift.sources import collection

CASES = [
    (jobs.total_documents, analytics.TOTAL_DOCUMENTS_SQL),
    (jobs.word_count_stats, analytics.WORD_COUNT_STATS_SQL),
    (jobs.char_count_stats, analytics.CHAR_COUNT_STATS_SQL),
    (jobs.reading_time_stats, analytics.READING_TIME_STATS_SQL),
    (jobs.language_distribution, analytics.LANGUAGE_DISTRIBUTION_SQL),
    (jobs.content_type_distribution, analytics.CONTENT_TYPE_DISTRIBUTION_SQL),
    (jobs.signal_counts, analytics.SIGNAL_COUNTS_SQL),
    (jobs.date_range, analytics.DATE_RANGE_SQL),
    (jobs.count_written, collection.COUNT_WRITTEN_SQL),
    (jobs.split_url_job, urls.SPLIT_URL_SQL),
    (jobs.normalize_url_job, urls.NORMALIZE_URL_SQL),
    (jobs.capture_status_summary, jobs.CAPTURE_STATUS_SUMMARY_SQL),
    (jobs.late_captures, jobs.LATE_CAPTURES_SQL),
    (jobs.url_variants, jobs.URL_VARIANTS_SQL),
    (jobs.dedupe_within_run, jobs.DEDUPE_WITHIN_RUN_SQL),
    (jobs.same_site, jobs.SAME_SITE_SQL),
    (jobs.run_output_name, jobs.RUN_OUTPUT_NAME_SQL),
    (jobs.resume_filter, jobs.RESUME_FILTER_SQL),
    (jobs.collection_coverage, jobs.COLLECTION_COVERAGE_SQL),
    (jobs.compact_collection, analytics.COMPACT_COLLECTION_SQL),
    (jobs.distribution_shares, analytics.DISTRIBUTION_SHARES_SQL),
    (jobs.collection_stats, analytics.COLLECTION_STATS_SQL),
    (jobs.clean_text_samples, text.CLEAN_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), sf01, sql)
