"""Each job with reference SQL returns the same multiset of rows as DuckDB over the same tables."""

import os

import pytest

from compare import assert_same, duck
from ledgerscope.oracles import oracle_queries
from ledgerscope.plans import jobs
from ledgerscope.streaming import jobs as streams

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    job = getattr(streams, name) if name.startswith("stream_") else getattr(jobs, name)
    assert_same(job(spark, tables), duck(ORACLES[name], tables))
