"""Spark jobs that ingest e-commerce CSV and workbook files into validated, queryable tables."""

from cartload.specs import ORDER_ITEMS, ORDERS, PRODUCTS, SHOP_TABLES, TableSpec

__all__ = ["ORDER_ITEMS", "ORDERS", "PRODUCTS", "SHOP_TABLES", "TableSpec"]
