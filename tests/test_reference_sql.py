"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import duckdb
import pytest

from regstar.plans import jobs, reference_sql
from regstar.sources import tables
from tests.helpers import norm, rows_of

TABLES = [tables.DOCUMENTS, tables.RECORDS, tables.PARTNER_VINS, tables.CHAT_QUESTIONS,
          tables.LANDING_FILES]


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, data_dir, dataset, name):
    folder = f"{data_dir}/{dataset}"
    expected = _duck(folder).execute(reference_sql.reference_sql(name)).fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    assert rows_of(got) == rows_of(expected)
    if "ORDER BY" in getattr(reference_sql, name.upper()).split(")")[-1]:
        assert [tuple(norm(x) for x in r) for r in got] == \
            [tuple(norm(x) for x in r) for r in expected], "presentation order differs"
