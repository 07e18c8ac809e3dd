"""Expected-result SQL (DuckDB dialect) for the feed data-quality audits."""

from __future__ import annotations

from stockroom.plans.feed_quality import REQUIRED_FEED_COLUMNS
from stockroom.schemas import FEED_NAMES

FEED_REQUIRED_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM sale_feed"
    for c in REQUIRED_FEED_COLUMNS
)

FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(DISTINCT {c}) AS distinct_values FROM sale_feed"
    for c in FEED_NAMES
)

FEED_DUPLICATE_ROWS_SQL = (
    "SELECT *, count(*) AS copies FROM sale_feed GROUP BY ALL HAVING count(*) > 1")

PRIOR_KEY_DUPLICATES_SQL = (
    "SELECT 'prior_customers' AS table_name, customer_id AS key_value, count(*) AS rows FROM prior_customers "
    "WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1 UNION ALL "
    "SELECT 'prior_products', product_id, count(*) FROM prior_products "
    "WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1")

FEED_UNKNOWN_PRODUCTS_SQL = (
    "SELECT sale_product_id AS product_id, count(*) AS feed_rows, min(sale_date) AS first_sale_date "
    "FROM sale_feed WHERE sale_product_id IS NOT NULL AND sale_product_id NOT IN "
    "(SELECT product_id FROM prior_products WHERE product_id IS NOT NULL) GROUP BY sale_product_id")

FEED_UNKNOWN_CUSTOMERS_SQL = (
    "SELECT sale_customer_id AS customer_id, count(*) AS feed_rows, min(sale_date) AS first_sale_date "
    "FROM sale_feed WHERE sale_customer_id IS NOT NULL AND sale_customer_id NOT IN "
    "(SELECT customer_id FROM prior_customers WHERE customer_id IS NOT NULL) GROUP BY sale_customer_id")

TOTAL_PRICE_MISMATCH_SQL = (
    "SELECT sale_product_id AS product_id, count(*) AS checked_rows, "
    "count(*) FILTER (WHERE sale_total_price <> product_price * sale_quantity) AS mismatched_rows, "
    "CAST(sum(product_price * sale_quantity - sale_total_price) FILTER "
    "(WHERE sale_total_price <> product_price * sale_quantity) AS DECIMAL(22,2)) AS gap FROM sale_feed "
    "WHERE product_price IS NOT NULL AND sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL "
    "GROUP BY sale_product_id HAVING mismatched_rows > 0")


def _conflicts(entity: str, key: str, cols: list[str]) -> str:
    c = ", ".join(cols)
    return (f"SELECT '{entity}' AS entity, CAST({key} AS VARCHAR) AS key_value, count(*) AS variants, "
            f"sum(n) AS rows FROM (SELECT {key}, {c}, count(*) AS n FROM sale_feed WHERE {key} IS NOT NULL "
            f"GROUP BY ALL) GROUP BY {key} HAVING count(*) >= 2")


NATURAL_KEY_CONFLICTS_SQL = " UNION ALL ".join([
    _conflicts("customer", "sale_customer_id", ["customer_first_name", "customer_last_name", "customer_age",
                                                "customer_email", "customer_country", "customer_postal_code"]),
    _conflicts("seller", "sale_seller_id", ["seller_first_name", "seller_last_name", "seller_email",
                                            "seller_country", "seller_postal_code"]),
    _conflicts("product", "sale_product_id", [
        "product_name", "product_category", "product_price", "product_weight", "product_color", "product_size",
        "product_brand", "product_material", "product_description", "product_rating", "product_reviews",
        "product_release_date", "product_expiry_date", "pet_category", "supplier_name"]),
    _conflicts("store", "store_name", ["store_location", "store_city", "store_state", "store_country",
                                       "store_phone", "store_email"]),
    _conflicts("supplier", "supplier_name", ["supplier_contact", "supplier_email", "supplier_phone",
                                             "supplier_address", "supplier_city", "supplier_country"]),
])

PRODUCT_PRICE_SPREAD_SQL = (
    "SELECT sale_product_id AS product_id, count(*) AS lines, count(product_price) AS priced_lines, "
    "min(product_price) AS min_price, max(product_price) AS max_price, "
    "count(DISTINCT product_price) AS distinct_prices FROM sale_feed WHERE sale_product_id IS NOT NULL "
    "GROUP BY sale_product_id")

# Brute force: walk each customer's ordered rows and start a version at every change.
CUSTOMER_ATTRIBUTE_HISTORY_SQL = (
    "WITH r AS (SELECT sale_customer_id AS customer_id, sale_date, customer_email AS email, "
    "customer_country AS country, row_number() OVER w AS rn, lag(customer_email) OVER w AS pe, "
    "lag(customer_country) OVER w AS pc FROM sale_feed WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL "
    "WINDOW w AS (PARTITION BY sale_customer_id ORDER BY sale_date ASC NULLS FIRST, customer_email ASC NULLS FIRST, "
    "customer_country ASC NULLS FIRST)), "
    "s AS (SELECT * FROM r WHERE rn = 1 OR pe IS DISTINCT FROM email OR pc IS DISTINCT FROM country) "
    "SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY rn) AS INTEGER) AS version, "
    "email, country, sale_date AS valid_from, lead(sale_date) OVER (PARTITION BY customer_id ORDER BY rn) AS valid_to "
    "FROM s")

CUSTOMER_NAME_VARIANTS_SQL = (
    "SELECT sale_customer_id AS customer_id, "
    "lower(regexp_replace(customer_first_name, '^\\s+|\\s+$', '', 'g')) AS normalized_name, "
    "count(DISTINCT customer_first_name) AS spellings, count(*) AS rows FROM sale_feed "
    "WHERE sale_customer_id IS NOT NULL AND customer_first_name IS NOT NULL GROUP BY ALL "
    "HAVING count(DISTINCT customer_first_name) >= 2")

PET_TYPE_CATEGORY_REVENUE_SQL = (
    "SELECT customer_pet_type, pet_category, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS revenue, "
    "count(*) AS lines, count(DISTINCT sale_customer_id) AS customers FROM sale_feed GROUP BY ALL")

PRODUCT_SUPPLIER_REVENUE_SPLIT_SQL = (
    "SELECT sale_product_id AS product_id, supplier_name, count(*) AS lines, "
    "CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS revenue, "
    "count(*) OVER (PARTITION BY sale_product_id) AS suppliers FROM sale_feed "
    "WHERE sale_product_id IS NOT NULL AND supplier_name IS NOT NULL GROUP BY sale_product_id, supplier_name")

EXPIRED_PRODUCT_SALES_SQL = (
    "SELECT sale_product_id AS product_id, count(*) AS expired_lines, "
    "CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS expired_revenue, max(product_expiry_date) AS last_expiry_date "
    "FROM sale_feed WHERE sale_date > product_expiry_date GROUP BY sale_product_id")

FEED_QUALITY_SQL = {
    "feed_required_nulls": FEED_REQUIRED_NULLS_SQL,
    "feed_column_profile": FEED_COLUMN_PROFILE_SQL,
    "feed_duplicate_rows": FEED_DUPLICATE_ROWS_SQL,
    "prior_key_duplicates": PRIOR_KEY_DUPLICATES_SQL,
    "feed_unknown_products": FEED_UNKNOWN_PRODUCTS_SQL,
    "feed_unknown_customers": FEED_UNKNOWN_CUSTOMERS_SQL,
    "total_price_mismatch": TOTAL_PRICE_MISMATCH_SQL,
    "natural_key_conflicts": NATURAL_KEY_CONFLICTS_SQL,
    "product_price_spread": PRODUCT_PRICE_SPREAD_SQL,
    "customer_attribute_history": CUSTOMER_ATTRIBUTE_HISTORY_SQL,
    "customer_name_variants": CUSTOMER_NAME_VARIANTS_SQL,
    "pet_type_category_revenue": PET_TYPE_CATEGORY_REVENUE_SQL,
    "product_supplier_revenue_split": PRODUCT_SUPPLIER_REVENUE_SPLIT_SQL,
    "expired_product_sales": EXPIRED_PRODUCT_SALES_SQL,
}

PRIOR_CUSTOMER_CHANGES_SQL = (
    "WITH latest AS (SELECT sale_customer_id AS customer_id, sale_date AS last_sale_date, "
    "customer_email AS feed_email, customer_country AS feed_country, row_number() OVER (PARTITION BY sale_customer_id "
    "ORDER BY sale_date DESC, customer_email ASC NULLS FIRST, customer_country ASC NULLS FIRST) AS r FROM sale_feed "
    "WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL) "
    "SELECT p.customer_id, p.customer_sk, p.email AS prior_email, p.country AS prior_country, l.feed_email, "
    "l.feed_country, l.last_sale_date FROM prior_customers p JOIN latest l ON p.customer_id = l.customer_id AND l.r = 1 "
    "WHERE p.email IS DISTINCT FROM l.feed_email OR p.country IS DISTINCT FROM l.feed_country")

PRODUCT_PRICE_HISTORY_SQL = (
    "WITH r AS (SELECT sale_product_id AS product_id, sale_date, product_price AS price, "
    "row_number() OVER w AS rn, lag(product_price) OVER w AS prev FROM sale_feed "
    "WHERE sale_product_id IS NOT NULL AND sale_date IS NOT NULL "
    "WINDOW w AS (PARTITION BY sale_product_id ORDER BY sale_date, product_price ASC NULLS FIRST)), "
    "s AS (SELECT * FROM r WHERE rn = 1 OR prev IS DISTINCT FROM price) "
    "SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY rn) AS INTEGER) AS version, price, "
    "sale_date AS valid_from, lead(sale_date) OVER (PARTITION BY product_id ORDER BY rn) AS valid_to FROM s")

FEED_QUALITY_SQL["prior_customer_changes"] = PRIOR_CUSTOMER_CHANGES_SQL
FEED_QUALITY_SQL["product_price_history"] = PRODUCT_PRICE_HISTORY_SQL

STORE_NAME_VARIANTS_SQL = (
    "SELECT lower(regexp_replace(store_name, '^\\s+|\\s+$', '', 'g')) AS normalized_name, "
    "count(DISTINCT store_name) AS spellings, count(*) AS rows, "
    "CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS revenue FROM sale_feed WHERE store_name IS NOT NULL "
    "GROUP BY 1 HAVING count(DISTINCT store_name) >= 2")

FEED_QUALITY_SQL["store_name_variants"] = STORE_NAME_VARIANTS_SQL
