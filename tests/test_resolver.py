"""The lookup hook: distinct uncached keys, failures as rows, cache refresh."""

import datetime as dt

import compare as C
from bibweave.plans import jobs

AT = dt.datetime(2026, 1, 1)
CW_SCHEMA = (
    "fetch_id bigint, from_scheme string, from_key string, to_scheme string, to_literal string, "
    "priority int, service string, fetched_at timestamp"
)


def test_lookup_job_skips_keys_the_crosswalk_holds(spark, scratch):
    folder = C.tables_dir("sf0.001")
    found = jobs.resolver_lookup(spark, folder, errors_out=f"{scratch}/errors")
    cw = spark.read.parquet(f"{folder}/id_crosswalk.parquet").select("from_scheme", "from_key")
    assert found.join(cw, ["from_scheme", "from_key"], "left_semi").count() == 0
    errors = spark.read.parquet(f"{scratch}/errors")
    assert set(r.reason for r in errors.collect()) <= {"lookup_failed"}
