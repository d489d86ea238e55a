"""Every job with reference SQL returns exactly the rows DuckDB computes from the same raw tables."""

import pytest

from compare import diff, duckdb_rows
from forecourt import jobs
from forecourt.plans.reference_sql import available, reference_sql

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_dir, dataset, name):
    root = f"{data_dir}/{dataset}"
    df = getattr(jobs, name)(spark, root)
    cols, ref = duckdb_rows(reference_sql(name), root, spark)
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], ref)
    assert not problem, problem
