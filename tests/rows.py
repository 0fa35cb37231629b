"""Small raw till exports built by the tests (all values made up)."""

from __future__ import annotations

from tillstar.sources.extracts import POS_TRANSACTIONS_SCHEMA

RAW_COLUMNS = POS_TRANSACTIONS_SCHEMA.fieldNames()


def raw_frame(spark, records: list[dict], source_file: str = "pos/landed=2024-04-01/t.csv"):
    """A raw till frame: every value text, unspecified fields filled plausibly."""
    import datetime as dt
    rows = []
    for i, rec in enumerate(records):
        base = {
            "invoice_id": f"X-{i}", "branch": "B", "city": "Northport", "customer_type": "Member",
            "gender": "Female", "product_line": "Toys", "unit_price": "10", "quantity": "1",
            "tax_5": "0.5", "total": "10.5", "date": "1/2/2024", "time": "10:00",
            "payment": "Cash", "cogs": "10", "gross_margin_percentage": "4.5",
            "gross_income": "0.5", "rating": "7", "source_file": source_file,
            "source_line": i + 2,
            "landed_at": dt.datetime(2024, 4, 1, 3, 0, tzinfo=dt.timezone.utc),
        }
        base.update(rec)
        rows.append(tuple(base[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, POS_TRANSACTIONS_SCHEMA)


# Eight sales covering ties, band edges, a missing rating, a missing product
# line and the 7-day boundary.
EDGE_SALES = [
    dict(invoice_id="E1", branch="B", city="Northport", product_line="Toys", total="100",
         date="1/6/2024", time="9:00", rating="8"),
    dict(invoice_id="E2", branch="A", city="Northport", product_line="Food", total="50",
         date="1/7/2024", time="12:59", rating="6"),
    dict(invoice_id="E3", branch="B", city="Northport", product_line="Toys", total="20",
         date="2/5/2024", time="13:00", rating=""),
    dict(invoice_id="E4", branch="B", city="Northport", product_line="Toys", total="30",
         date="3/24/2024", time="21:59", rating="7"),
    dict(invoice_id="E5", branch="A", city="Northport", product_line="Food", total="60",
         date="3/25/2024", time="8:59", rating="9"),
    dict(invoice_id="E6", branch="A", city="Northport", product_line="Food", total="40",
         date="1/9/2023", time="22:00", rating="6"),
    dict(invoice_id="E7", branch="C", city="Southvale", product_line="Food", total="10",
         date="3/26/2024", time="17:59", rating="5"),
    dict(invoice_id="E8", branch="C", city="Southvale", product_line=None, total="5",
         date="3/31/2024", time="18:00", rating="4"),
]
