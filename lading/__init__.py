"""Lading: an order and shipping data warehouse built on PySpark.

It reads and cleans order-line exports, quarantines invalid lines, models the rest as a star schema
with validated keys, and reports on data quality, delivery performance and sales.
"""

__version__ = "0.1.0"
