"""Each table-driven job equals its restatement in DuckDB SQL, on the small and the odd tables."""

import os

import pytest

import compare as C
from bibweave.plans import jobs
from bibweave.plans import reference_sql as R

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(R) if n.endswith("_SQL"))
SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(C.tables_dir(s))]


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return C.tables_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return C.duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, folder, con, name):
    got = C.spark_rows(getattr(jobs, name)(spark, folder))
    want = C.duck_rows(con, getattr(R, name.upper() + "_SQL"))
    assert got == want, C.diff(got, want)
