"""Table declarations shared by the loaders, the checks and the reports.

The sales feed is a flat, 50-column table with one row per sale line. Every
column is nullable and no column is a key. The declarations below are the
single source of truth for column order and types: the CSV parser binds
fields to them by position, and writers conform frames to them before
storing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The feed's columns, in the order in which exports deliver them.
FEED_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("id", T.IntegerType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", T.DecimalType(10, 2)),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.DateType()),
    ("sale_customer_id", T.LongType()),
    ("sale_seller_id", T.LongType()),
    ("sale_product_id", T.LongType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", T.DecimalType(10, 2)),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", T.DecimalType(10, 2)),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", T.DecimalType(3, 1)),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.DateType()),
    ("product_expiry_date", T.DateType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
)

FEED_NAMES: tuple[str, ...] = tuple(name for name, _ in FEED_COLUMNS)

FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_COLUMNS])

# Landing table of delivered CSV files: one row per CSV record.
RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("record_no", T.LongType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("record", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class Dimension:
    """A star dimension keyed by one natural key of the feed.

    ``attributes`` pairs each feed column with its dimension column, in the
    order that breaks ties between rows sharing the earliest sale date.
    ``columns`` is the stored column order, surrogate key first.
    """

    table: str
    key_source: str
    key: str
    surrogate: str
    attributes: tuple[tuple[str, str], ...]
    columns: tuple[str, ...]
    required: tuple[str, ...]


STAR_CUSTOMER = Dimension(
    table="star_customer",
    key_source="sale_customer_id",
    key="customer_id",
    surrogate="customer_sk",
    attributes=(
        ("customer_first_name", "first_name"),
        ("customer_last_name", "last_name"),
        ("customer_age", "age"),
        ("customer_email", "email"),
        ("customer_country", "country"),
        ("customer_postal_code", "postal_code"),
    ),
    columns=("customer_sk", "customer_id", "first_name", "last_name", "age", "email", "country",
             "postal_code"),
    required=("first_name", "last_name"),
)

STAR_SELLER = Dimension(
    table="star_seller",
    key_source="sale_seller_id",
    key="seller_id",
    surrogate="seller_sk",
    attributes=(
        ("seller_first_name", "first_name"),
        ("seller_last_name", "last_name"),
        ("seller_email", "email"),
        ("seller_country", "country"),
        ("seller_postal_code", "postal_code"),
    ),
    columns=("seller_sk", "seller_id", "first_name", "last_name", "email", "country", "postal_code"),
    required=("first_name", "last_name"),
)

STAR_PRODUCT = Dimension(
    table="star_product",
    key_source="sale_product_id",
    key="product_id",
    surrogate="product_sk",
    attributes=(
        ("product_name", "name"),
        ("product_category", "category"),
        ("product_price", "price"),
        ("product_weight", "weight"),
        ("product_color", "color"),
        ("product_size", "size"),
        ("product_brand", "brand"),
        ("product_material", "material"),
        ("product_description", "description"),
        ("product_rating", "rating"),
        ("product_reviews", "reviews"),
        ("product_release_date", "release_date"),
        ("product_expiry_date", "expiry_date"),
        ("pet_category", "pet_category"),
        ("supplier_name", "supplier_name"),
    ),
    columns=("product_sk", "product_id", "name", "category", "brand", "material", "weight", "color",
             "size", "description", "rating", "reviews", "release_date", "expiry_date",
             "pet_category", "price", "supplier_id"),
    required=("name",),
)

STAR_STORE = Dimension(
    table="star_store",
    key_source="store_name",
    key="name",
    surrogate="store_sk",
    attributes=(
        ("store_location", "location"),
        ("store_city", "city"),
        ("store_state", "state"),
        ("store_country", "country"),
        ("store_phone", "phone"),
        ("store_email", "email"),
    ),
    columns=("store_sk", "store_id", "name", "location", "city", "state", "country", "phone",
             "email"),
    required=("name",),
)

STAR_SUPPLIER = Dimension(
    table="star_supplier",
    key_source="supplier_name",
    key="name",
    surrogate="supplier_sk",
    attributes=(
        ("supplier_contact", "contact"),
        ("supplier_email", "email"),
        ("supplier_phone", "phone"),
        ("supplier_address", "address"),
        ("supplier_city", "city"),
        ("supplier_country", "country"),
    ),
    columns=("supplier_sk", "name", "contact", "email", "phone", "address", "city", "country"),
    required=("name",),
)

STAR_DIMENSIONS = (STAR_CUSTOMER, STAR_SELLER, STAR_PRODUCT, STAR_STORE, STAR_SUPPLIER)

STAR_DATE_COLUMNS = ("date_sk", "sale_date", "year", "quarter", "month", "day", "weekday")

STAR_SALES_COLUMNS = ("sale_sk", "sale_id", "date_sk", "customer_sk", "seller_sk", "product_sk",
                      "store_sk", "quantity", "total_price", "price")


@dataclass(frozen=True)
class SnowflakeTable:
    """A snowflake dimension: one row per distinct tuple of feed columns."""

    table: str
    key: str
    attributes: tuple[tuple[str, str], ...]
    required: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key,) + tuple(target for _, target in self.attributes)


SNOW_SUPPLIER = SnowflakeTable(
    table="snowflake_supplier",
    key="supplier_id",
    attributes=(
        ("supplier_name", "name"),
        ("supplier_contact", "contact"),
        ("supplier_email", "email"),
        ("supplier_phone", "phone"),
        ("supplier_address", "address"),
        ("supplier_city", "city"),
        ("supplier_country", "country"),
    ),
    required=("name",),
)

SNOW_CUSTOMER = SnowflakeTable(
    table="snowflake_customer",
    key="customer_id",
    attributes=(
        ("customer_first_name", "first_name"),
        ("customer_last_name", "last_name"),
        ("customer_age", "age"),
        ("customer_email", "email"),
        ("customer_country", "country"),
        ("customer_postal_code", "postal_code"),
        ("customer_pet_type", "pet_type"),
        ("customer_pet_name", "pet_name"),
        ("customer_pet_breed", "pet_breed"),
    ),
    required=("first_name", "last_name"),
)

SNOW_SELLER = SnowflakeTable(
    table="snowflake_seller",
    key="seller_id",
    attributes=(
        ("seller_first_name", "first_name"),
        ("seller_last_name", "last_name"),
        ("seller_email", "email"),
        ("seller_country", "country"),
        ("seller_postal_code", "postal_code"),
    ),
    required=("first_name", "last_name"),
)

SNOW_STORE = SnowflakeTable(
    table="snowflake_store",
    key="store_id",
    attributes=(
        ("store_name", "name"),
        ("store_location", "location"),
        ("store_city", "city"),
        ("store_state", "state"),
        ("store_country", "country"),
        ("store_phone", "phone"),
        ("store_email", "email"),
    ),
    required=("name",),
)

# The product table's feed attributes; the matched supplier id is appended.
SNOW_PRODUCT = SnowflakeTable(
    table="snowflake_product",
    key="product_id",
    attributes=(
        ("product_name", "name"),
        ("product_category", "category"),
        ("product_brand", "brand"),
        ("product_material", "material"),
        ("product_weight", "weight"),
        ("product_color", "color"),
        ("product_size", "size"),
        ("product_description", "description"),
        ("product_rating", "rating"),
        ("product_reviews", "reviews"),
        ("product_release_date", "release_date"),
        ("product_expiry_date", "expiry_date"),
        ("pet_category", "pet_category"),
    ),
    required=("name",),
)

SNOW_SALES_COLUMNS = ("sale_id", "sale_date", "customer_id", "seller_id", "product_id", "store_id",
                      "quantity", "total_price")

# Columns on which the snowflake fact finds each dimension row (feed, dimension).
SNOW_MATCH_CUSTOMER = (("customer_first_name", "first_name"), ("customer_last_name", "last_name"),
                       ("customer_email", "email"))
SNOW_MATCH_SELLER = (("seller_first_name", "first_name"), ("seller_last_name", "last_name"),
                     ("seller_email", "email"))
SNOW_MATCH_PRODUCT = (("product_name", "name"), ("product_brand", "brand"),
                      ("product_category", "category"), ("product_material", "material"),
                      ("product_weight", "weight"), ("product_color", "color"),
                      ("product_size", "size"))
SNOW_MATCH_STORE = (("store_name", "name"), ("store_email", "email"))
SNOW_MATCH_SUPPLIER = (("supplier_name", "name"), ("supplier_email", "email"))
