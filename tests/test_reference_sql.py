"""Each job with reference SQL returns the same bag of rows as DuckDB does."""

from pathlib import Path

import pytest

from dealerlake import jobs
from tests.compare import diff, duckdb_rows, spark_rows

SQL_DIR = Path(jobs.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), folder)
    assert df.columns == cols
    actual = spark_rows(df)
    assert sum(actual.values()) == sum(expected.values()), diff(actual, expected)
    assert actual == expected, diff(actual, expected)
