"""Expected-result SQL (DuckDB dialect) for the snowflake tables and its audits.

The fact here is built with an explicit join and per-row ids, the brute-force
way, so it checks the DataFrame code's per-key counting independently.
"""

from __future__ import annotations



def _dim(name: str, key: str, attrs: list[tuple[str, str]]) -> str:
    cols = ", ".join(f"{s} AS {t}" for s, t in attrs)
    order = ", ".join(f"{t} ASC NULLS FIRST" for _, t in attrs)
    return (f"{name} AS (SELECT row_number() OVER (ORDER BY {order}) AS {key}, * "
            f"FROM (SELECT DISTINCT {cols} FROM sale_feed))")


_SUPPLIER = [("supplier_name", "name"), ("supplier_contact", "contact"), ("supplier_email", "email"),
             ("supplier_phone", "phone"), ("supplier_address", "address"), ("supplier_city", "city"),
             ("supplier_country", "country")]
_CUSTOMER = [("customer_first_name", "first_name"), ("customer_last_name", "last_name"),
             ("customer_age", "age"), ("customer_email", "email"), ("customer_country", "country"),
             ("customer_postal_code", "postal_code"), ("customer_pet_type", "pet_type"),
             ("customer_pet_name", "pet_name"), ("customer_pet_breed", "pet_breed")]
_SELLER = [("seller_first_name", "first_name"), ("seller_last_name", "last_name"), ("seller_email", "email"),
           ("seller_country", "country"), ("seller_postal_code", "postal_code")]
_STORE = [("store_name", "name"), ("store_location", "location"), ("store_city", "city"),
          ("store_state", "state"), ("store_country", "country"), ("store_phone", "phone"),
          ("store_email", "email")]
_PRODUCT = [("product_name", "name"), ("product_category", "category"), ("product_brand", "brand"),
            ("product_material", "material"), ("product_weight", "weight"), ("product_color", "color"),
            ("product_size", "size"), ("product_description", "description"), ("product_rating", "rating"),
            ("product_reviews", "reviews"), ("product_release_date", "release_date"),
            ("product_expiry_date", "expiry_date"), ("pet_category", "pet_category")]

_product_cols = ", ".join(f"f.{s} AS {t}" for s, t in _PRODUCT)
_product_order = ", ".join(f"{t} ASC NULLS FIRST" for _, t in _PRODUCT) + ", supplier_id ASC NULLS FIRST"

# The snowflake dimensions.
SNOWFLAKE_CTES = "WITH " + ",\n".join([
    _dim("sf_supplier", "supplier_id", _SUPPLIER),
    _dim("sf_customer", "customer_id", _CUSTOMER),
    _dim("sf_seller", "seller_id", _SELLER),
    _dim("sf_store", "store_id", _STORE),
    f"sf_product AS (SELECT row_number() OVER (ORDER BY {_product_order}) AS product_id, * FROM ("
    f"SELECT DISTINCT {_product_cols}, s.supplier_id FROM sale_feed f JOIN sf_supplier s "
    "ON f.supplier_name = s.name AND f.supplier_email = s.email))",
]) + "\n"

SNOWFLAKE_SUPPLIER_SQL = SNOWFLAKE_CTES + "SELECT * FROM sf_supplier"
SNOWFLAKE_CUSTOMER_SQL = SNOWFLAKE_CTES + "SELECT * FROM sf_customer"
SNOWFLAKE_SELLER_SQL = SNOWFLAKE_CTES + "SELECT * FROM sf_seller"
SNOWFLAKE_STORE_SQL = SNOWFLAKE_CTES + "SELECT * FROM sf_store"
SNOWFLAKE_PRODUCT_SQL = SNOWFLAKE_CTES + "SELECT * FROM sf_product"

SNOWFLAKE_SQL = {
    "snowflake_supplier": SNOWFLAKE_SUPPLIER_SQL,
    "snowflake_customer": SNOWFLAKE_CUSTOMER_SQL,
    "snowflake_seller": SNOWFLAKE_SELLER_SQL,
    "snowflake_store": SNOWFLAKE_STORE_SQL,
    "snowflake_product": SNOWFLAKE_PRODUCT_SQL,
}
