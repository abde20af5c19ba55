"""The document job in batch and as a stream: laws of the output and restart safety."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from sitesift.plans.documents import DocumentConfig, build_documents, finished_documents, read_documents, run_document_job
from sitesift.sources import tables as T
from sitesift.sources.collection import collection_urls, read_collection


def test_site_job_writes_each_written_url_once(spark, sf001, tmp_path):
    from sitesift import jobs

    out = str(tmp_path / "site_docs")
    outcomes = jobs.run_site_job(spark, sf001, out)
    written = {r.url for r in outcomes.filter(F.col("outcome") == "written").collect()}
    docs = read_documents(spark, out)
    assert sorted(r.url for r in docs.collect()) == sorted(written)
    jobs.run_site_job(spark, sf001, out)
    assert read_documents(spark, out).count() == len(written)
