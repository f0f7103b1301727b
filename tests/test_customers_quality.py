import inspect

import pytest

from herald.plans import customers, quality, reference_sql
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

JOBS = {
    "page_customers": customers.page_customers,
    "search_customers_by_name": customers.search_customers_by_name,
    "customers_by_location": customers.customers_by_location,
    "customers_by_product": customers.customers_by_product,
    "customer_profiles": customers.customer_profiles,
    "lookup_campaigns": customers.lookup_campaigns,
    "lookup_customers": customers.lookup_customers,
    "lookup_customers_by_phone": customers.lookup_customers_by_phone,
    "lookup_messages": customers.lookup_messages,
    "validate_customers": quality.validate_customers,
    "validate_campaigns": quality.validate_campaigns,
    "validate_messages": quality.validate_messages,
    "duplicate_phones": quality.duplicate_phones,
    "duplicate_message_pairs": quality.duplicate_message_pairs,
    "orphan_messages": quality.orphan_messages,
    "orphan_send_jobs": quality.orphan_send_jobs,
    "uncontacted_customers": quality.uncontacted_customers,
    "clean_customers": quality.clean_customers,
    "clean_messages": quality.clean_messages,
}


def run(job, spark, source, out_dir):
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, source, out_dir=out_dir)
    return job(spark, source)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, size, out_dir):
    source = data_dir(size)
    assert_same_rows(run(JOBS[name], spark, source, out_dir), reference_sql(name), source)
