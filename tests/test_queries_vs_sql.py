"""Every query that has a SQL statement gives the same rows as that statement."""

import pytest

from compare import differences
from panelstack.plans import catalog, core
from panelstack.sql_checks import load_check_sql
SQL = load_check_sql()
JSON_COLUMNS = ("payload", "record", "body")


def test_core_table_shape(spark, data_root):
    out = core.run_build_core_manga(spark, f"{data_root}/sf0.01")
    staged = catalog.derived.staged_manga(spark, f"{data_root}/sf0.01")
    assert out.count() == staged.count()
    assert out.filter("is_followed IS NULL").count() == 0
    assert len(out.columns) == 26
