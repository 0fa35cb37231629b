import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillstar.operators.clean import parse_sales
from tillstar.operators.star import build_star
from tillstar.sources.csv_extracts import read_csv_extract

# Made-up till lines for the test.
CSV = """Invoice ID,Branch,City,Customer type,Gender,Product line,Unit price,Quantity, Tax 5% ,Total,Date,Time,Payment,cogs,gross margin percentage,gross income,Rating
I-1,B,"Port, North",Member,Female,Toys,10.00,2,1.0000,21.0000,1/5/2019,13:08,Cash,20.00,4.7619,1.0000,9.1
I-2,A,Southvale,Normal,Male,Food,5.50,NA,0.2750,5.7750,2019-01-06,9:05:30,Ewallet,5.50,4.7619,0.2750,NA
I-3,B,"Port, North",Member,Male,Toys,1.00,3.0,0.1500,3.1500,2/30/2019,25:00,Cash,3.00,4.7619,0.1500,7
I-4,C,Westby,Normal,Female,,2.00,1,0.1000,2.1000,1/7/2019,10:00,Credit card,2.00,4.7619,0.1000,
"""


def test_csv_extract_to_star(spark):
    folder = tempfile.mkdtemp(prefix="tillstar-csv-")
    with open(os.path.join(folder, "sales.csv"), "w", encoding="utf-8") as fh:
        fh.write(CSV)
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a sales file\n")
    raw = read_csv_extract(spark, folder)
    assert "tax_5" in raw.columns and "invoice_id" in raw.columns
    sales = parse_sales(raw)
    rows = {r["invoice_id"]: r for r in sales.collect()}
    assert rows["I-1"]["city"] == "Port, North" and rows["I-1"]["time"] == "13:08:00"
    assert rows["I-2"]["quantity"] is None and rows["I-2"]["time"] == "09:05:30"
    assert rows["I-3"]["quantity"] == 3 and rows["I-3"]["date"] is None
    assert rows["I-4"]["product_line"] is None and rows["I-4"]["rating"] is None
    star = build_star(sales)
    assert [tuple(r) for r in star.dim_store.orderBy("store_id").collect()] == [
        (1, "B", "Port, North"), (2, "A", "Southvale"), (3, "C", "Westby")]
    fact = star.fact.orderBy("sales_id").select("sales_id", "invoice_id", "product_id").collect()
    assert [(r[0], r[1]) for r in fact] == [(1, "I-1"), (2, "I-2"), (3, "I-3"), (4, "I-4")]
    assert star.fact.where(F.col("product_id") == 0).count() == 1
