"""Every job with reference SQL returns the same rows as that SQL, on clean and dirty tables."""

import os

import pytest

from nightwatt.plans import jobs, reference_sql, runs
from nightwatt.sources.store import TableStore
from nightwatt.streaming import rate_stream
from tests.rowcompare import diff, duck_connect, rows_of_duck, rows_of_spark

STORED = {
    "ingest_billing": runs.ingest_billing,
    "monthly_refresh": runs.monthly_refresh,
    "build_rental_mart": runs.build_rental_mart,
    "build_street_mart": runs.build_street_mart,
    "export_rental_file": runs.export_rental_file,
    "publish_views": runs.publish_views,
    "backfill_all_months": runs.backfill_all_months,
    "settle_rental_year": runs.settle_rental_year,
    "stream_rate_history_ingest": rate_stream.stream_rate_history_ingest,
    "stream_current_rate": rate_stream.stream_current_rate,
    "rate_activity_by_month": rate_stream.rate_activity_by_month,
}
#: Jobs that a dirty input stops on purpose (an error check blocks the rental mart).
GATED = {"monthly_refresh", "resume_monthly_refresh"}


def _job(name):
    return STORED.get(name) or getattr(jobs, name, None)


def _rebuild(spark, source_dir, scratch):
    store = TableStore(spark, os.path.join(scratch, "rebuild-" + os.path.basename(source_dir)))
    runs.ingest_billing(spark, source_dir, store=store)
    return runs.rebuild_marts_from_raw(spark, source_dir, store=store)


def _resume(spark, source_dir, scratch):
    store = TableStore(spark, os.path.join(scratch, "resume-" + os.path.basename(source_dir)))

    class Stop(Exception):
        pass

    def stop(step):
        if step == "raw_equipment":
            raise Stop(step)
    with pytest.raises(Stop):
        runs.monthly_refresh_run(spark, source_dir, jobs.DEFAULT_MONTH, store, on_step=stop)
    return runs.resume_monthly_refresh(spark, source_dir, store=store)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql.available())
def test_matches_reference_sql(spark, data_dir, scratch, dataset, name):
    source = os.path.join(data_dir, dataset)
    if dataset == "odd" and name in GATED:
        pytest.skip("the dirty tables repeat active connections, which blocks the rental mart")
    if name == "rebuild_marts_from_raw":
        got = _rebuild(spark, source, scratch)
    elif name == "resume_monthly_refresh":
        got = _resume(spark, source, scratch)
    else:
        got = _job(name)(spark, source)
    con = duck_connect(source)
    s, d = rows_of_spark(got), rows_of_duck(con, reference_sql.reference_sql(name))
    assert s == d, diff(s, d)
