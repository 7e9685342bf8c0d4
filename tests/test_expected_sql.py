"""Every query that has expected-result SQL returns exactly what the SQL returns, on two data sets."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import assert_same_bag
from tunestar.queries import funds, listening, loads, star, streams

SQL_DIR = Path(__file__).resolve().parents[1] / "tunestar" / "queries" / "sql"
MODULES = (star, listening, loads, funds, streams)


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    df = query(name)(spark, data_dir)
    assert_same_bag(df, (SQL_DIR / f"{name}.sql").read_text(), data_dir)
