"""CSV files with moving and growing columns, landed one after the other."""

from lakemill.plans import landed_csv
from lakemill.session import workspace

# made-up rows; the second file has its columns elsewhere, a new one, and quoted text
FILES = {
    "product_catalog/a.csv": "product_id,product_name,category,manufacturer,list_price\n1,x,y,z,2.5\n",
    "production_records/a.csv": "record_id,product_id,production_date,quantity_produced,plant\n1,1,2024-01-01T00:00:00Z,5, North \n",
    "sales_records/a.csv": "sales_id,product_id,quantity_sold,sale_price_per_unit,customer_id\n1,7,2,1.5,CU1\n,7,2,1.5,CU1\n",
}
LATER = 'sales_region_id,customer_id,coupon,product_id,sales_id,sale_price_per_unit,quantity_sold\n3,"a ""b"",\nc",ten,7,2,4.0,1\n4,,,7,3,,1\n'


def land(root, name, text):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_columns_are_matched_by_name_and_added(spark, tmp_path):
    for name, text in FILES.items():
        land(tmp_path, name, text)
    run = lambda: [tuple(r) for r in landed_csv.gold_from_landed_csv(spark, str(tmp_path)).collect()]
    assert run() == [(7, 3.0, 1.5, 2, 1.5, 1.5, 1, 0)]
    land(tmp_path, "sales_records/b.csv", LATER)
    assert run() == run() == [(7, 7.0, 2.75, 4, 4.0, 1.5, 3, 2)]

    folder = workspace(spark, "landed_csv", str(tmp_path))
    bronze = {r.sales_id: r for r in landed_csv.read_parts(spark, f"{folder}/bronze/sales_records").collect()}
    assert len(bronze) == 4 and bronze[2].customer_id == 'a "b",\nc' and bronze[2].coupon == "ten" and bronze[1].coupon is None
    assert bronze[3].customer_id is None and bronze[2].input_file.endswith("b.csv")
    assert landed_csv.read_parts(spark, f"{folder}/quarantined/sales_records").count() == 1


def test_rows_shorter_than_the_widest_are_not_malformed(spark, tmp_path, monkeypatch):
    for name, text in FILES.items():
        land(tmp_path, name, text)
    monkeypatch.setitem(landed_csv.CSV_OPTIONS, "mode", "FAILFAST")
    assert [r.number_of_sales for r in landed_csv.gold_from_landed_csv(spark, str(tmp_path)).collect()] == [1]


def test_files_are_parsed_once_for_headers_and_rows(spark, tmp_path, monkeypatch):
    for name, text in FILES.items():
        land(tmp_path, name, text)
    kept, by_header = [], landed_csv.by_header
    monkeypatch.setattr(landed_csv, "by_header", lambda rows, feed: kept.append(rows.storageLevel) or by_header(rows, feed))
    landed_csv.gold_from_landed_csv(spark, str(tmp_path))
    assert len(kept) == len(FILES) and all(level.useDisk and not level.useMemory for level in kept)


def test_rows_of_other_lengths_than_their_header(spark, tmp_path):
    # made-up rows: one before the header, a short one, one with more cells than the header, and one without values
    odd = "9,7,1,1.0\nsales_id,product_id,quantity_sold,sale_price_per_unit\n1,7\n2,7,3,1.5,more,,cells\n,,,\n"
    for name, text in {**FILES, "sales_records/a.csv": odd}.items():
        land(tmp_path, name, text)
    landed_csv.gold_from_landed_csv(spark, str(tmp_path))
    folder = workspace(spark, "landed_csv", str(tmp_path))
    bronze = landed_csv.read_parts(spark, f"{folder}/bronze/sales_records")
    assert "more" not in bronze.columns
    rows = bronze.select("sales_id", "product_id", "quantity_sold", "sale_price_per_unit").collect()
    assert {tuple(r) for r in rows} == {(9, 7, 1, 1.0), (1, 7, None, None), (2, 7, 3, 1.5), (None, None, None, None)} and len(rows) == 4
