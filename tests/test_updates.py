import inspect

import pytest
from pyspark.sql import functions as F

from herald.operators import updates as up
from herald.plans import reference_sql, updates
from herald.sources.tables import Catalog
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, rows_of_spark

JOBS = {
    "patch_customers": updates.patch_customers,
    "set_preferred_product": updates.set_preferred_product,
    "delete_customers": updates.delete_customers,
    "customer_change_apply": updates.customer_change_apply,
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, size, out_dir):
    source = data_dir(size)
    job = JOBS[name]
    df = job(spark, source, out_dir=out_dir) if "out_dir" in inspect.signature(job).parameters else job(spark, source)
    assert_same_rows(df, reference_sql(name), source)


def test_change_log_in_batches_equals_at_once(spark):
    c = Catalog(spark, data_dir("odd"))
    customers, log = c.table("customers"), c.table("customer_patches")
    at_once, _ = up.apply_change_log(customers, log)
    cut = log.agg(F.percentile_approx("seq", 0.5)).first()[0]
    first, _ = up.apply_change_log(customers, log.where(F.col("seq") <= cut))
    both, _ = up.apply_change_log(first, log.where(F.col("seq") > cut))
    assert sorted(rows_of_spark(both)) == sorted(rows_of_spark(at_once))
