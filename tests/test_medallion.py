from lakemill.plans import medallion
from tests.compare import assert_matches_sql
from tests.conftest import duck


def test_sales_medallion_matches_sql(spark, mid_dir):
    gold = medallion.sales_medallion(spark, mid_dir)
    assert gold.columns == medallion.GOLD_COLUMNS
    assert_matches_sql(gold, duck(mid_dir), medallion.SALES_STATISTICS_SQL)


def test_sales_medallion_rerun_adds_nothing(spark, mid_dir):
    first = medallion.sales_medallion(spark, mid_dir).collect()
    again = medallion.sales_medallion(spark, mid_dir).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_sales_medallion_cdc_matches_sql(spark, mid_dir):
    gold = medallion.sales_medallion_cdc(spark, mid_dir)
    assert_matches_sql(gold, duck(mid_dir), medallion.LATEST_SALES_STATISTICS_SQL)


def test_restarted_application_resumes_from_the_same_workspace(spark, tmp_path):
    from lakemill.session import checkpoint_root, workspace

    root = checkpoint_root(spark)
    assert workspace(spark, "job", "/in") == workspace(spark, "job", "/in")
    assert workspace(spark, "job", "/in").startswith(root)
    assert workspace(spark, "job", "/in") != workspace(spark, "job", "/other")
