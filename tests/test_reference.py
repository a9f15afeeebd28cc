"""Every job with reference SQL returns exactly the reference result (as a multiset of rows)."""

import duckdb
import pytest

from starforge import jobs
from starforge.compare import diff_results
from starforge.reference_sql import reference_sql

REFERENCE = reference_sql()


@pytest.fixture(scope="module")
def delivery_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def duck(delivery_dir):
    con = duckdb.connect()
    for t in ("log_lines", "song_docs", "log_jsonpaths", "past_events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{delivery_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference(spark, duck, delivery_dir, name):
    result = getattr(jobs, name)(spark, delivery_dir)
    ref = duck.execute(REFERENCE[name]).fetchdf()
    assert result.columns == list(ref.columns)
    rows = [r.asDict() for r in result.collect()]
    assert diff_results(rows, ref.to_dict("records"), list(ref.columns)) is None
