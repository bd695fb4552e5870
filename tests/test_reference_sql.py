"""Every job that has reference SQL gives the same rows as DuckDB running
that SQL over the same tables (sf0.01 and the odd-rows copy)."""

from __future__ import annotations

import pytest

from shelfline.jobs import JOBS
from shelfline.oracles import ORACLE_SQL
from tests.conftest import assert_same_rows, duck_for, duck_rows

# Jobs whose result is a written-and-read-back table compare its content.
NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck_for(base)
    want = duck_rows(con, ORACLE_SQL[name])
    got = JOBS[name](spark, base)
    assert_same_rows(got, want)
