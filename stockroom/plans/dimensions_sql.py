"""Expected-result SQL (DuckDB dialect) for merging the feed into the existing dimensions."""

from __future__ import annotations

from stockroom.plans.star_sql import _CUSTOMER, _PRODUCT, _winner_cte

_customer_cols = "first_name, last_name, age, email, country, postal_code"
_product_cols = ("name, category, brand, material, weight, color, size, description, rating, reviews, "
                 "release_date, expiry_date, pet_category, price")

CUSTOMER_DIMENSION_UPSERT_SQL = (
    "WITH " + _winner_cte("w_customer", "sale_customer_id", "customer_id", _CUSTOMER) + ",\n"
    "new AS (SELECT * FROM w_customer WHERE customer_id IS NOT NULL AND customer_id NOT IN "
    "(SELECT customer_id FROM prior_customers WHERE customer_id IS NOT NULL))\n"
    f"SELECT customer_sk, customer_id, {_customer_cols} FROM prior_customers UNION ALL "
    "SELECT (SELECT coalesce(max(customer_sk), 0) FROM prior_customers) + row_number() OVER (ORDER BY customer_id), "
    f"customer_id, {_customer_cols} FROM new")

PRODUCT_DIMENSION_UPSERT_SQL = (
    "WITH " + _winner_cte("w_product", "sale_product_id", "product_id", _PRODUCT) + ",\n"
    "new AS (SELECT * FROM w_product WHERE product_id IS NOT NULL AND product_id NOT IN "
    "(SELECT product_id FROM prior_products WHERE product_id IS NOT NULL))\n"
    f"SELECT product_sk, product_id, {_product_cols}, supplier_id FROM prior_products UNION ALL "
    "SELECT (SELECT coalesce(max(product_sk), 0) FROM prior_products) + row_number() OVER (ORDER BY product_id), "
    f"product_id, {_product_cols}, CAST(NULL AS BIGINT) FROM new")

DIMENSIONS_SQL = {
    "customer_dimension_upsert": CUSTOMER_DIMENSION_UPSERT_SQL,
    "product_dimension_upsert": PRODUCT_DIMENSION_UPSERT_SQL,
}
