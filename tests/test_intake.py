"""Loading searches once, however often the load runs."""

from __future__ import annotations

from collections import Counter

import pytest

from staylens import jobs
from staylens.sources.storage import new_folder


def as_bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("job", [jobs.searches_intake, jobs.searches_enrich, jobs.contacts_enrich])
def test_a_named_run_goes_on_where_it_stopped(spark, data_root, job, request):
    folder, run = f"{data_root}/sf0.001", f"test-{request.node.callspec.id}-{new_folder(spark, '')[-8:]}"
    once = as_bag(job(spark, folder, run=run))
    assert as_bag(job(spark, folder, run=run)) == once == as_bag(job(spark, folder))
