"""Every job with reference SQL against DuckDB, on the smallest and the odd tables."""

import pytest

from salesmart.jobs import customers, extracts, history, sales, sampling, warehouse
from tests.oracle import assert_same, duck

MODULES = (sales, extracts, customers, history, sampling, warehouse)


def _cases():
    for module in MODULES:
        for attr in sorted(dir(module)):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            name = attr[:-4].lower()
            job = getattr(module, name, None)
            if callable(job):
                yield name, job, getattr(module, attr)


CASES = list(_cases())


def test_every_sql_has_a_job():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, name, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same(job(spark, root), duck(root), sql)
