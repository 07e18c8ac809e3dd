"""Expected-result SQL (DuckDB dialect) for the star tables and the star reports.

Each constant is one self-contained query over the views ``sale_feed``,
``feed_records``, ``prior_customers`` and ``prior_products``. They state the
expected results independently of the DataFrame code and are used by the
tests to check it. ASC orderings spell out NULLS FIRST, as Spark sorts them.
"""

from __future__ import annotations


def _winner_cte(name: str, key: str, key_alias: str, attrs: list[tuple[str, str]]) -> str:
    order = ", ".join(["sale_date ASC NULLS FIRST"] + [f"{s} ASC NULLS FIRST" for s, _ in attrs])
    cols = ", ".join([f"{key} AS {key_alias}"] + [f"{s} AS {t}" for s, t in attrs])
    return (
        f"{name} AS (SELECT {cols} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY {order}) AS rn FROM sale_feed) WHERE rn = 1)"
    )


_CUSTOMER = [("customer_first_name", "first_name"), ("customer_last_name", "last_name"),
             ("customer_age", "age"), ("customer_email", "email"), ("customer_country", "country"),
             ("customer_postal_code", "postal_code")]
_SELLER = [("seller_first_name", "first_name"), ("seller_last_name", "last_name"),
           ("seller_email", "email"), ("seller_country", "country"), ("seller_postal_code", "postal_code")]
_PRODUCT = [("product_name", "name"), ("product_category", "category"), ("product_price", "price"),
            ("product_weight", "weight"), ("product_color", "color"), ("product_size", "size"),
            ("product_brand", "brand"), ("product_material", "material"),
            ("product_description", "description"), ("product_rating", "rating"),
            ("product_reviews", "reviews"), ("product_release_date", "release_date"),
            ("product_expiry_date", "expiry_date"), ("pet_category", "pet_category"),
            ("supplier_name", "supplier_name")]
_STORE = [("store_location", "location"), ("store_city", "city"), ("store_state", "state"),
          ("store_country", "country"), ("store_phone", "phone"), ("store_email", "email")]
_SUPPLIER = [("supplier_contact", "contact"), ("supplier_email", "email"), ("supplier_phone", "phone"),
             ("supplier_address", "address"), ("supplier_city", "city"), ("supplier_country", "country")]

# Natural-key dimensions, the fact rows and the surrogate-keyed dimensions.
STAR_CTES = "WITH " + ",\n".join([
    _winner_cte("w_customer", "sale_customer_id", "customer_id", _CUSTOMER),
    _winner_cte("w_seller", "sale_seller_id", "seller_id", _SELLER),
    _winner_cte("w_product", "sale_product_id", "product_id", _PRODUCT),
    _winner_cte("w_store", "store_name", "name", _STORE),
    _winner_cte("w_supplier", "supplier_name", "name", _SUPPLIER),
    "dim_supplier AS (SELECT row_number() OVER (ORDER BY name ASC NULLS FIRST) AS supplier_sk, * FROM w_supplier)",
    "dim_customer AS (SELECT row_number() OVER (ORDER BY customer_id ASC NULLS FIRST) AS customer_sk, * FROM w_customer)",
    "dim_seller AS (SELECT row_number() OVER (ORDER BY seller_id ASC NULLS FIRST) AS seller_sk, * FROM w_seller)",
    "dim_store AS (SELECT row_number() OVER (ORDER BY name ASC NULLS FIRST) AS store_sk, * FROM w_store)",
    "dim_product AS (SELECT row_number() OVER (ORDER BY p.product_id ASC NULLS FIRST) AS product_sk, p.*, "
    "s.supplier_sk AS supplier_id FROM w_product p LEFT JOIN dim_supplier s ON p.supplier_name = s.name)",
    "dim_date AS (SELECT row_number() OVER (ORDER BY sale_date ASC NULLS FIRST) AS date_sk, sale_date, "
    "CAST(year(sale_date) AS INTEGER) AS year, CAST(quarter(sale_date) AS INTEGER) AS quarter, "
    "CAST(month(sale_date) AS INTEGER) AS month, CAST(day(sale_date) AS INTEGER) AS day, "
    "CAST(dayofweek(sale_date) + 1 AS INTEGER) AS weekday FROM (SELECT DISTINCT sale_date FROM sale_feed))",
    "fact AS (SELECT f.sale_date, d.year, d.month, d.weekday, f.sale_customer_id AS customer_id, "
    "f.sale_seller_id AS seller_id, f.sale_product_id AS product_id, f.store_name, "
    "f.sale_quantity AS quantity, f.sale_total_price AS total_price, f.product_price AS price "
    "FROM sale_feed f JOIN dim_date d ON f.sale_date = d.sale_date "
    "WHERE f.sale_customer_id IS NOT NULL AND f.sale_seller_id IS NOT NULL "
    "AND f.sale_product_id IS NOT NULL AND f.store_name IS NOT NULL AND f.supplier_name IS NOT NULL)",
    "monthly AS (SELECT year, month, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue, "
    "CAST(sum(quantity) AS BIGINT) AS quantity FROM fact GROUP BY year, month)",
]) + "\n"

STAR_CUSTOMER_SQL = STAR_CTES + "SELECT customer_sk, customer_id, first_name, last_name, age, email, country, postal_code FROM dim_customer"
STAR_SELLER_SQL = STAR_CTES + "SELECT seller_sk, seller_id, first_name, last_name, email, country, postal_code FROM dim_seller"
STAR_PRODUCT_SQL = STAR_CTES + (
    "SELECT product_sk, product_id, name, category, brand, material, weight, color, size, description, "
    "rating, reviews, release_date, expiry_date, pet_category, price, supplier_id FROM dim_product")
STAR_STORE_SQL = STAR_CTES + (
    "SELECT store_sk, CAST(NULL AS BIGINT) AS store_id, name, location, city, state, country, phone, email FROM dim_store")
STAR_SUPPLIER_SQL = STAR_CTES + "SELECT supplier_sk, name, contact, email, phone, address, city, country FROM dim_supplier"
STAR_DATE_SQL = STAR_CTES + "SELECT date_sk, sale_date, year, quarter, month, day, weekday FROM dim_date"

# The fact's surrogate key order ties equal rows, so the check leaves sale_sk out.
STAR_SALES_SQL = STAR_CTES + (
    "SELECT CAST(NULL AS BIGINT) AS sale_id, d.date_sk, c.customer_sk, s.seller_sk, p.product_sk, t.store_sk, "
    "f.quantity, f.total_price, f.price FROM fact f JOIN dim_date d ON f.sale_date = d.sale_date "
    "JOIN dim_customer c ON f.customer_id = c.customer_id JOIN dim_seller s ON f.seller_id = s.seller_id "
    "JOIN dim_product p ON f.product_id = p.product_id JOIN dim_store t ON f.store_name = t.name")

TOP10_PRODUCTS_SQL = STAR_CTES + (
    "SELECT p.product_id, p.name, p.category, CAST(sum(f.quantity) AS BIGINT) AS total_quantity, "
    "CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_revenue FROM fact f JOIN dim_product p USING (product_id) "
    "GROUP BY p.product_id, p.name, p.category ORDER BY total_quantity DESC NULLS LAST, p.product_id ASC LIMIT 10")

REVENUE_BY_CATEGORY_SQL = STAR_CTES + (
    "SELECT p.category, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_revenue FROM fact f "
    "JOIN dim_product p USING (product_id) GROUP BY p.category")

PRODUCT_RATINGS_SQL = STAR_CTES + "SELECT product_id, name, category, rating, reviews FROM dim_product"

TOP10_CUSTOMERS_SQL = STAR_CTES + (
    "SELECT c.customer_id, c.first_name, c.last_name, c.country, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_spent "
    "FROM fact f JOIN dim_customer c USING (customer_id) GROUP BY ALL "
    "ORDER BY total_spent DESC NULLS LAST, c.customer_id ASC LIMIT 10")

CUSTOMERS_BY_COUNTRY_SQL = STAR_CTES + (
    "SELECT country, count(DISTINCT customer_id) AS num_customers FROM dim_customer GROUP BY country")

AVG_CHECK_BY_CUSTOMER_SQL = STAR_CTES + (
    "SELECT customer_id, CAST(sum(total_price) AS DOUBLE) / NULLIF(CAST(count(quantity) AS DOUBLE), 0) AS avg_check "
    "FROM fact GROUP BY customer_id")

MONTHLY_TRENDS_SQL = STAR_CTES + "SELECT year, month, revenue, quantity FROM monthly"

YEARLY_TRENDS_SQL = STAR_CTES + (
    "SELECT year, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity "
    "FROM fact GROUP BY year")

YOY_TRENDS_BY_MONTH_SQL = STAR_CTES + (
    "SELECT year, month, revenue, CAST(coalesce(prev, 0) AS DECIMAL(20,2)) AS prev_year_revenue, "
    "coalesce(CAST(revenue - prev AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0), 0.0) AS diff_change "
    "FROM (SELECT *, lag(revenue) OVER (PARTITION BY month ORDER BY year) AS prev FROM monthly)")

AVG_ORDER_SIZE_BY_MONTH_SQL = STAR_CTES + (
    "SELECT year, month, CAST(revenue AS DOUBLE) / NULLIF(CAST(quantity AS DOUBLE), 0) AS avg_order_size FROM monthly")

CUMULATIVE_MONTHLY_REVENUE_SQL = STAR_CTES + (
    "SELECT year, month, revenue, "
    "CAST(sum(revenue) OVER (PARTITION BY year ORDER BY month ROWS UNBOUNDED PRECEDING) AS DECIMAL(20,2)) AS year_to_date_revenue, "
    "CAST(sum(revenue) OVER (ORDER BY year, month ROWS UNBOUNDED PRECEDING) AS DECIMAL(20,2)) AS running_revenue FROM monthly")

TOP5_STORES_SQL = STAR_CTES + (
    "SELECT s.name, s.city, s.country, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue FROM fact f "
    "JOIN dim_store s ON f.store_name = s.name GROUP BY ALL ORDER BY revenue DESC NULLS LAST, s.name ASC LIMIT 5")

SALES_BY_CITY_COUNTRY_SQL = STAR_CTES + (
    "SELECT s.city, s.country, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue, "
    "CAST(sum(f.quantity) AS BIGINT) AS quantity FROM fact f JOIN dim_store s ON f.store_name = s.name GROUP BY ALL")

AVG_CHECK_BY_STORE_SQL = STAR_CTES + (
    "SELECT store_name AS name, CAST(sum(total_price) AS DOUBLE) / NULLIF(CAST(count(quantity) AS DOUBLE), 0) AS avg_check "
    "FROM fact GROUP BY store_name")

STORE_WEEKDAY_REVENUE_SQL = STAR_CTES + (
    "SELECT store_name AS name, weekday, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue, count(*) AS lines "
    "FROM fact GROUP BY ALL")

_SUPPLIER_FACT = (
    "supplied AS (SELECT f.*, p.price AS product_price, s.name AS supplier, s.city AS supplier_city, "
    "s.country AS supplier_country FROM fact f JOIN dim_product p USING (product_id) "
    "JOIN dim_supplier s ON p.supplier_id = s.supplier_sk)")

TOP5_SUPPLIERS_SQL = STAR_CTES.rstrip() + ",\n" + _SUPPLIER_FACT + "\n" + (
    "SELECT supplier AS name, supplier_city AS city, supplier_country AS country, "
    "CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue FROM supplied GROUP BY ALL "
    "ORDER BY revenue DESC NULLS LAST, name ASC LIMIT 5")

AVG_PRICE_BY_SUPPLIER_SQL = STAR_CTES.rstrip() + ",\n" + _SUPPLIER_FACT + "\n" + (
    "SELECT supplier AS name, CAST(sum(product_price) AS DOUBLE) / NULLIF(CAST(count(product_price) AS DOUBLE), 0) "
    "AS avg_price FROM supplied GROUP BY supplier")

SALES_BY_SUPPLIER_COUNTRY_SQL = STAR_CTES.rstrip() + ",\n" + _SUPPLIER_FACT + "\n" + (
    "SELECT supplier_country AS country, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue, "
    "CAST(sum(quantity) AS BIGINT) AS quantity FROM supplied GROUP BY supplier_country")

HIGHEST_RATED_PRODUCTS_SQL = STAR_CTES + (
    "SELECT product_id, name, rating FROM dim_product ORDER BY rating DESC NULLS LAST, product_id ASC NULLS FIRST LIMIT 10")

LOWEST_RATED_PRODUCTS_SQL = STAR_CTES + (
    "SELECT product_id, name, rating FROM dim_product ORDER BY rating ASC NULLS FIRST, product_id ASC NULLS FIRST LIMIT 10")

TOP_REVIEWED_PRODUCTS_SQL = STAR_CTES + (
    "SELECT product_id, name, reviews FROM dim_product ORDER BY reviews DESC NULLS LAST, product_id ASC NULLS FIRST LIMIT 10")

RATING_SALES_CORRELATION_SQL = STAR_CTES + (
    "SELECT CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0 "
    "THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS rating_sales_correlation FROM ("
    "SELECT coalesce(CAST(p.rating AS DOUBLE), 0) AS x, coalesce(CAST(sum(f.quantity) AS DOUBLE), 0) AS y "
    "FROM fact f JOIN dim_product p USING (product_id) GROUP BY p.product_id, p.rating)")

TOP_PRODUCTS_PER_CATEGORY_SQL = STAR_CTES + (
    "SELECT category, CAST(rank AS INTEGER) AS rank, product_id, name, revenue FROM ("
    "SELECT p.category, p.product_id, p.name, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue, "
    "row_number() OVER (PARTITION BY p.category ORDER BY sum(f.total_price) DESC NULLS LAST, p.product_id ASC) AS rank "
    "FROM fact f JOIN dim_product p USING (product_id) GROUP BY p.category, p.product_id, p.name) WHERE rank <= 3")

CUSTOMER_RFM_SQL = STAR_CTES + (
    "SELECT customer_id, max(sale_date) AS last_sale_date, count(DISTINCT sale_date) AS sale_days, "
    "count(*) AS lines, CAST(sum(total_price) AS DECIMAL(20,2)) AS spent FROM fact GROUP BY customer_id")

FIRST_PURCHASE_COHORTS_SQL = STAR_CTES + (
    "SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, "
    "count(*) AS customers, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue FROM ("
    "SELECT customer_id, month, revenue, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM ("
    "SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(total_price) AS revenue "
    "FROM fact GROUP BY ALL)) GROUP BY ALL")

SELLER_PERFORMANCE_SQL = STAR_CTES + (
    "SELECT s.seller_id, s.first_name, s.last_name, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue, "
    "count(*) AS lines, count(DISTINCT f.customer_id) AS customers, count(DISTINCT f.store_name) AS stores "
    "FROM fact f JOIN dim_seller s USING (seller_id) GROUP BY ALL")

CATEGORY_REVENUE_ROLLUP_SQL = STAR_CTES + (
    "SELECT CASE grouping(year, p.category) WHEN 0 THEN 'year_category' WHEN 1 THEN 'year' ELSE 'all' END "
    "AS grouping_level, year, p.category, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue, "
    "CAST(sum(f.quantity) AS BIGINT) AS quantity FROM fact f JOIN dim_product p USING (product_id) "
    "GROUP BY ROLLUP (year, p.category)")

CATEGORY_MONTHLY_SHARE_SQL = STAR_CTES + (
    "SELECT year, month, category, revenue, CAST(revenue AS DOUBLE) / "
    "NULLIF(CAST(sum(revenue) OVER (PARTITION BY year, month) AS DOUBLE), 0) AS share FROM ("
    "SELECT year, month, p.category, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue "
    "FROM fact f JOIN dim_product p USING (product_id) GROUP BY ALL)")

STAR_SQL = {
    "star_customer": STAR_CUSTOMER_SQL,
    "star_seller": STAR_SELLER_SQL,
    "star_product": STAR_PRODUCT_SQL,
    "star_store": STAR_STORE_SQL,
    "star_supplier": STAR_SUPPLIER_SQL,
    "star_date": STAR_DATE_SQL,
    "top10_products": TOP10_PRODUCTS_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "product_ratings": PRODUCT_RATINGS_SQL,
    "top10_customers": TOP10_CUSTOMERS_SQL,
    "customers_by_country": CUSTOMERS_BY_COUNTRY_SQL,
    "avg_check_by_customer": AVG_CHECK_BY_CUSTOMER_SQL,
    "monthly_trends": MONTHLY_TRENDS_SQL,
    "yearly_trends": YEARLY_TRENDS_SQL,
    "yoy_trends_by_month": YOY_TRENDS_BY_MONTH_SQL,
    "avg_order_size_by_month": AVG_ORDER_SIZE_BY_MONTH_SQL,
    "cumulative_monthly_revenue": CUMULATIVE_MONTHLY_REVENUE_SQL,
    "top5_stores": TOP5_STORES_SQL,
    "sales_by_city_country": SALES_BY_CITY_COUNTRY_SQL,
    "avg_check_by_store": AVG_CHECK_BY_STORE_SQL,
    "store_weekday_revenue": STORE_WEEKDAY_REVENUE_SQL,
    "top5_suppliers": TOP5_SUPPLIERS_SQL,
    "avg_price_by_supplier": AVG_PRICE_BY_SUPPLIER_SQL,
    "sales_by_supplier_country": SALES_BY_SUPPLIER_COUNTRY_SQL,
    "highest_rated_products": HIGHEST_RATED_PRODUCTS_SQL,
    "lowest_rated_products": LOWEST_RATED_PRODUCTS_SQL,
    "top_reviewed_products": TOP_REVIEWED_PRODUCTS_SQL,
    "rating_sales_correlation": RATING_SALES_CORRELATION_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "first_purchase_cohorts": FIRST_PURCHASE_COHORTS_SQL,
    "seller_performance": SELLER_PERFORMANCE_SQL,
    "category_revenue_rollup": CATEGORY_REVENUE_ROLLUP_SQL,
    "category_monthly_share": CATEGORY_MONTHLY_SHARE_SQL,
}

STORE_MONTHLY_REVENUE_SQL = STAR_CTES + (
    "SELECT store_name AS name, year, month, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue, "
    "CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS lines FROM fact GROUP BY ALL")

STAR_SQL["store_monthly_revenue"] = STORE_MONTHLY_REVENUE_SQL
