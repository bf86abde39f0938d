import os

import pytest

from lakemill.operators.changes import change_feed
from lakemill.plans import catalog
from tests.compare import assert_matches_sql
from tests.conftest import duck

CASES = [
    (catalog.catalog_as_of_version, catalog.CATALOG_AS_OF_SQL),
    (catalog.catalog_version_history, catalog.CATALOG_HISTORY_SQL),
    (catalog.catalog_restore_version, catalog.CATALOG_RESTORE_SQL),
    (catalog.catalog_change_feed, catalog.CATALOG_CHANGE_FEED_SQL),
    (catalog.catalog_delete_where, catalog.CATALOG_DELETE_SQL),
    (catalog.catalog_merge, catalog.CATALOG_MERGE_SQL),
    (catalog.catalog_replica_sync, catalog.CATALOG_REPLICA_SQL),
    (catalog.sale_list_price_as_of, catalog.SALE_PRICE_AS_OF_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_catalog_job_matches_sql(spark, job, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("operation,job", [(catalog.catalog_delete_where, "catalog_delete"), (catalog.catalog_merge, "catalog_merge"),
                                           (catalog.catalog_restore_version, "catalog_restore")])
def test_operations_append_a_version(spark, mid_dir, operation, job):
    versioned = catalog.versioned_catalog(spark, mid_dir)
    last = catalog.latest_version(versioned)
    result = operation(spark, mid_dir)
    history = catalog.catalog_history(spark, mid_dir, job)
    before, after = catalog.catalog_at(history, last), catalog.catalog_at(history, last + 1)
    same = lambda a, b: change_feed(a, b, catalog.KEYS, catalog.VALUES).isEmpty()
    assert same(before, catalog.catalog_as_of_version(spark, mid_dir, last)) and not same(before, after)
    assert same(after, catalog.catalog_as_of_version(spark, mid_dir) if job == "catalog_restore" else result)
