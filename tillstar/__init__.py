"""tillstar: a Spark-native retail sales warehouse.

Raw till and partner exports are parsed into typed sales rows, modelled as a
star schema (``dim_product``, ``dim_store``, ``fact_sales``), checked, loaded
as Parquet, and summarised by product, store and city reports. Every step is
a DataFrame transformation, so the same code runs on a laptop and on a
cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
