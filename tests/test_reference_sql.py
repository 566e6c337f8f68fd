import duckdb
import pytest

from lookalike.plans import reports

TABLES = ["deliveries", "premium_listing", "premium_detail", "budget_tiles", "budget_detail"]


def _normalise(rows):
    return sorted(tuple("<null>" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("name", sorted(reports.REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_equals_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = con.execute(reports.REFERENCE_SQL[name]).fetchall()
    df = getattr(reports, name)(spark, base)
    got = [tuple(r) for r in df.collect()]
    if name == "latest_deliveries":
        got = [r[:3] + (r[4], r[5]) for r in got]
        expected = [r[:3] + (r[4], r[5]) for r in expected]
    assert _normalise(got) == _normalise(expected)
