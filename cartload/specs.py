"""Schemas, keys, partitioning and integrity rules for the shop's three tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class TableSpec:
    """A table definition used to configure the generic jobs.

    Attributes:
        name: The catalog name, also used for the table's directory and input file.
        schema: The required columns, in order, with their target types.
        key: The primary key column.
        partition_by: The partition column of the stored table.
        expected_filled: Non-key columns that validation checks for nulls.
        parents: Tables referenced by a foreign key column named after the parent's key.
    """

    name: str
    schema: StructType
    key: str
    partition_by: str
    expected_filled: tuple[str, ...] = ()
    parents: tuple[TableSpec, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name != self.key]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRODUCTS = TableSpec(
    name="products",
    schema=_build_schema(
        product_id=StringType(),
        department_id=StringType(),
        department=StringType(),
        product_name=StringType(),
    ),
    key="product_id",
    partition_by="department_id",
    expected_filled=("department_id", "product_name"),
)

ORDERS = TableSpec(
    name="orders",
    schema=_build_schema(
        order_num=StringType(),
        order_id=StringType(),
        user_id=StringType(),
        order_timestamp=TimestampNTZType(),
        total_amount=DoubleType(),
        date=DateType(),
    ),
    key="order_id",
    partition_by="date",
    expected_filled=("user_id", "order_timestamp", "total_amount", "date"),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    schema=_build_schema(
        id=StringType(),
        order_id=StringType(),
        user_id=StringType(),
        days_since_prior_order=IntegerType(),
        product_id=StringType(),
        add_to_cart_order=IntegerType(),
        reordered=BooleanType(),
        order_timestamp=TimestampNTZType(),
        date=DateType(),
    ),
    key="id",
    partition_by="date",
    expected_filled=("order_id", "user_id", "product_id"),
    parents=(ORDERS, PRODUCTS),
)

# In load order: parent tables come before the table that references them.
SHOP_TABLES = (PRODUCTS, ORDERS, ORDER_ITEMS)

# Ordering columns that determine the latest row for a key, most significant first.
DELIVERY_ORDER = ("delivery_id", "line_no")
UPLOAD_ORDER = ("modified_at", "object_key", "record_no")
