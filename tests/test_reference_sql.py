"""Each job against its reference SQL in DuckDB, on shared test tables."""

import os

import pytest

from cartpath import catalog
from cartpath.plans.reference import available, reference_sql
from tests.compare import as_multiset, duckdb_rows, spark_multiset

RENAMED = {"latest_config": "latest_config_query", "config_changes": "config_changes_query"}
BATCH_JOBS = [n for n in available() if hasattr(catalog, RENAMED.get(n, n))]


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_matches_reference(spark, data_dir, name):
    for folder in folders(data_dir):
        names, rows = duckdb_rows(folder, reference_sql(name))
        got = getattr(catalog, RENAMED.get(name, name))(spark, folder)
        assert sorted(got.columns) == sorted(names), name
        expected = as_multiset(names, rows, names)
        actual = spark_multiset(got, names)
        missing = expected - actual
        extra = actual - expected
        assert not missing and not extra, (
            f"{name} on {os.path.basename(folder)}: {sum(missing.values())} missing, "
            f"{sum(extra.values())} extra; e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
        )
