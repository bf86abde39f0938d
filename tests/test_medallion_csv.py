"""The medallion pipeline over landed CSV files, in two landings."""

import pandas as pd

from lakemill.plans import medallion

# made-up feed rows for the test; the second landing corrects sale 1 and adds sale 3
SALES_1 = """sales_id,product_id,sale_date,quantity_sold,sale_price_per_unit,customer_id,sales_region_id,salesperson_id,file_name,landed_at
1,10,2024-01-02T10:00:00Z,2,5.5, cu000000001,1,7,s1.csv,2024-01-03T00:00:00Z
2,10,2024-01-02T11:00:00Z,1,"4.0",CU000000002,1,7,s1.csv,2024-01-03T00:00:00Z
,11,2024-01-02T12:00:00Z,3,1.0,CU000000003,2,8,s1.csv,2024-01-03T00:00:00Z
4,,2024-01-02T12:00:00Z,3,1.0,,2,8,s1.csv,2024-01-03T00:00:00Z
"""
SALES_2 = """sales_id,product_id,sale_date,quantity_sold,sale_price_per_unit,customer_id,sales_region_id,salesperson_id,file_name,landed_at
1,10,2024-01-02T10:00:00Z,3,5.5,CU000000001,1,7,s2.csv,2024-01-05T00:00:00Z
3,11,2024-01-04T09:30:00.123456Z,-1,9.25,"CU0000,00004",3,9,s2.csv,2024-01-05T00:00:00Z
"""
PRODUCTION = """record_id,product_id,production_date,quantity_produced,plant,file_name,landed_at
1,10,2024-01-01T00:00:00Z,150,North ,p1.csv,2024-01-02T00:00:00Z
"""
CATALOG = """product_id,product_name,category,manufacturer,list_price,file_name,landed_at
10,"Widget, large",tools,Acme,12.5,c1.csv,2024-01-01T00:00:00Z
"""


def _land(root, feed, name, text):
    d = root / feed
    d.mkdir(parents=True, exist_ok=True)
    (d / name).write_text(text)


def _gold(df):
    return {r.product_id: (r.total_sales_amount, r.number_of_sales, r.total_quantity_sold) for r in df.collect()}


def test_landed_csv_through_bronze_silver_gold(spark, tmp_path):
    landing = tmp_path / "landing"
    _land(landing, "sales_records", "s1.csv", SALES_1)
    _land(landing, "production_records", "p1.csv", PRODUCTION)
    _land(landing, "product_catalog", "c1.csv", CATALOG)
    first = _gold(medallion.medallion_from_landing(spark, str(landing)))
    assert first == {10: (2 * 5.5 + 4.0, 2, 3)}

    _land(landing, "sales_records", "s2.csv", SALES_2)
    every = _gold(medallion.medallion_from_landing(spark, str(landing)))
    assert every == {10: (2 * 5.5 + 4.0 + 3 * 5.5, 3, 6), 11: (-9.25, 1, -1)}
    latest = _gold(medallion.medallion_from_landing(spark, str(landing), latest=True))
    assert latest == {10: (3 * 5.5 + 4.0, 2, 4), 11: (-9.25, 1, -1)}


def test_csv_values_survive_landing(spark, tmp_path):
    from datetime import datetime, timezone

    from lakemill.session import workspace

    landing = tmp_path / "landing"
    _land(landing, "sales_records", "s1.csv", SALES_1)
    _land(landing, "sales_records", "s2.csv", SALES_2)
    _land(landing, "production_records", "p1.csv", PRODUCTION)
    _land(landing, "product_catalog", "c1.csv", CATALOG)
    medallion.medallion_from_landing(spark, str(landing))
    ws = workspace(spark, "medallion_landing", str(landing))
    bronze = {r.sales_id: r for r in spark.read.parquet(f"{ws}/bronze/sales_records").collect() if r.sales_id}
    assert bronze[3].customer_id == "CU0000,00004"
    assert bronze[3].sale_date.replace(tzinfo=timezone.utc) == datetime(2024, 1, 4, 9, 30, 0, 123456, tzinfo=timezone.utc) \
        or bronze[3].sale_date == datetime(2024, 1, 4, 9, 30, 0, 123456)
    assert bronze[2].sale_price_per_unit == 4.0 and bronze[3].input_file.endswith("s2.csv")
    every = spark.read.parquet(f"{ws}/bronze/sales_records").collect()
    assert " cu000000001" in {r.customer_id for r in every} and len(every) == 6
    catalog = spark.read.parquet(f"{ws}/bronze/product_catalog").first()
    assert catalog.product_name == "Widget, large"
