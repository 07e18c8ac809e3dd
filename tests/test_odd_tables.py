"""Star, report and snowflake jobs match their expected-result SQL on tables with NULLs and repeated rows."""

from __future__ import annotations

import os

import pytest

from stockroom import runs
from stockroom.plans.dimensions_sql import DIMENSIONS_SQL
from stockroom.plans.snowflake_sql import SNOWFLAKE_SQL
from stockroom.plans.star_sql import STAR_SQL

from .compare import check_against_sql

CASES = sorted(set(STAR_SQL) | {k for k in SNOWFLAKE_SQL if k != "snowflake_sales"} | set(DIMENSIONS_SQL))
SQL = {**STAR_SQL, **SNOWFLAKE_SQL, **DIMENSIONS_SQL}


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    check_against_sql(getattr(runs, name)(spark, odd), SQL[name], odd)
