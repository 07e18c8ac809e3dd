"""Retail sales warehouse on Spark.

Loads a flat pet-shop sales feed (from Parquet, delivered CSV records or a
JDBC table), builds star and snowflake models with dense surrogate keys and
constraint checks, and computes sales, customer, store, supplier and product
reports, data-quality audits and streaming aggregates, all as DataFrame jobs.
"""

__all__ = ["schemas"]
