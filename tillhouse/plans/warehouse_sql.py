"""The warehouse load and its reports stated in plain SQL (DuckDB dialect).

These statements say, independently of the Spark code, what each job
returns.  They read the feed tables registered as views under their own names
(``txn_lines``, ``product_master``, ``product_refresh``, ``customer_master``)
and are used by the tests to check the Spark jobs row for row.
"""

# Accepted master data, classified staged lines, the five dimensions and the fact.
WAREHOUSE_CTES = r"""
WITH
pm AS (
  SELECT *, regexp_replace(replace(price, '$', ''), '^\s+|\s+$', '', 'g') AS pcore
  FROM product_master),
pm2 AS (
  SELECT *, CASE WHEN regexp_full_match(pcore, '[0-9]{1,8}(\.[0-9]{1,2})?')
                 THEN CAST(pcore AS DECIMAL(10,2)) END AS pval
  FROM pm),
prod_class AS (
  SELECT *, CASE
    WHEN product_id IS NULL OR supplier_id IS NULL OR store_id IS NULL
      OR coalesce(regexp_full_match(product_name, '\s*'), true)
      OR coalesce(regexp_full_match(supplier_name, '\s*'), true)
      OR coalesce(regexp_full_match(store_name, '\s*'), true) THEN 'missing_field'
    WHEN pval IS NULL THEN 'bad_price'
    WHEN length(product_name) > 150 OR length(supplier_name) > 50
      OR length(store_name) > 30 THEN 'too_long'
  END AS reason
  FROM pm2),
products AS (
  SELECT product_id, product_name, pval AS price, supplier_id, supplier_name, store_id, store_name
  FROM prod_class WHERE reason IS NULL),
cust_class AS (
  SELECT *, CASE
    WHEN customer_id IS NULL OR coalesce(regexp_full_match(customer_name, '\s*'), true)
      OR coalesce(regexp_full_match(gender, '\s*'), true) THEN 'missing_field'
    WHEN length(customer_name) > 30 OR length(gender) > 10 THEN 'too_long'
  END AS reason
  FROM customer_master),
customers AS (
  SELECT customer_id, customer_name, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingest_seq) AS rn
    FROM cust_class WHERE reason IS NULL) WHERE rn = 1),
lines AS (
  SELECT t.*, CASE WHEN regexp_full_match(transaction_date,
      '(0?[1-9]|1[0-2])/[0-9]{1,2}/[0-9]{4} ([01]?[0-9]|2[0-3]):[0-5][0-9]')
    THEN string_split_regex(transaction_date, '[/ :]') END AS pp
  FROM txn_lines t),
parsed AS (
  SELECT * EXCLUDE (pp), CASE WHEN pp IS NOT NULL AND CAST(pp[2] AS INT) >= 1
      AND CAST(pp[2] AS INT) <= day(last_day(make_date(CAST(pp[3] AS INT), CAST(pp[1] AS INT), 1)))
    THEN make_timestamp(CAST(pp[3] AS BIGINT), CAST(pp[1] AS BIGINT), CAST(pp[2] AS BIGINT),
                        CAST(pp[4] AS BIGINT), CAST(pp[5] AS BIGINT), 0) END AS sale_ts
  FROM lines),
joined AS (
  SELECT l.*, p.product_name, p.price, p.supplier_id, p.supplier_name, p.store_id,
         p.store_name, c.customer_name,
         p.product_id IS NULL AS missing_product, c.customer_id IS NULL AS missing_customer,
         CAST(l.quantity AS DECIMAL(10,0)) * p.price AS amount
  FROM parsed l LEFT JOIN products p ON l.product_id = p.product_id
  LEFT JOIN customers c ON l.customer_id = c.customer_id),
classified AS (
  SELECT *, CASE WHEN order_id IS NULL THEN 'missing_order'
                 WHEN sale_ts IS NULL THEN 'bad_date'
                 WHEN NOT missing_product AND NOT missing_customer
                      AND abs(amount) >= 100000000 THEN 'amount_overflow' END AS reason
  FROM joined),
enriched AS (
  SELECT ingest_seq, order_id, product_id, customer_id, quantity, sale_ts, product_name, price,
         supplier_id, supplier_name, store_id, store_name, customer_name,
         CAST(amount AS DECIMAL(10,2)) AS total_sale, load_id
  FROM classified WHERE reason IS NULL AND NOT missing_product AND NOT missing_customer),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, product_id, customer_id
                                 ORDER BY ingest_seq) AS rn FROM enriched) WHERE rn = 1),
fact_sales AS (
  SELECT order_id, product_id, customer_id, supplier_id, order_id AS time_id, store_id,
         quantity, total_sale FROM dedup),
dim_product AS (SELECT product_id, product_name, price FROM products),
dim_customer AS (SELECT customer_id, customer_name, gender FROM customers),
dim_supplier AS (
  SELECT supplier_id, arg_min(supplier_name, product_id) AS supplier_name
  FROM products GROUP BY supplier_id),
dim_store AS (
  SELECT store_id, arg_min(store_name, product_id) AS store_name
  FROM products GROUP BY store_id),
order_time AS (
  SELECT order_id, arg_min(sale_ts, ingest_seq) AS ts FROM dedup GROUP BY order_id),
dim_time AS (
  SELECT order_id AS time_id, CAST(ts AS DATE) AS transaction_date,
         CASE WHEN dayofweek(ts) IN (0, 6) THEN 1 ELSE 0 END AS weekend,
         strftime(ts, '%H:%M:%S') AS time_of_day,
         CASE WHEN month(ts) <= 6 THEN 1 ELSE 2 END AS half_of_year,
         CAST(month(ts) AS INT) AS month, CAST(quarter(ts) AS INT) AS quarter,
         CAST(year(ts) AS INT) AS year
  FROM order_time),
sales AS (
  SELECT f.*, t.transaction_date, t.year, t.quarter, t.month, t.weekend,
         p.product_name, s.supplier_name, st.store_name
  FROM fact_sales f JOIN dim_time t USING (time_id) JOIN dim_product p USING (product_id)
  JOIN dim_supplier s USING (supplier_id) JOIN dim_store st USING (store_id))
"""

INGEST_PRODUCTS_SQL = WAREHOUSE_CTES + "SELECT * FROM products"

PRODUCT_REJECTS_SQL = WAREHOUSE_CTES + """
SELECT product_id, product_name, price, supplier_id, supplier_name, store_id, store_name, reason
FROM prod_class WHERE reason IS NOT NULL"""

CLEAN_PRICES_SQL = WAREHOUSE_CTES + """
SELECT product_id, price AS price_text, pval AS price FROM pm2"""

INGEST_CUSTOMERS_SQL = WAREHOUSE_CTES + "SELECT * FROM customers"

CUSTOMER_REJECTS_SQL = WAREHOUSE_CTES + """
SELECT ingest_seq, customer_id, customer_name, gender, reason
FROM cust_class WHERE reason IS NOT NULL"""

LOAD_MASTER_DATA_SQL = WAREHOUSE_CTES + """
SELECT 'products' AS table_name, 'loaded' AS outcome, count(*) AS row_count FROM products
UNION ALL SELECT 'products', 'rejected', count(*) FROM prod_class WHERE reason IS NOT NULL
UNION ALL SELECT 'customers', 'loaded', count(*) FROM customers
UNION ALL SELECT 'customers', 'rejected', count(*) FROM cust_class WHERE reason IS NOT NULL
UNION ALL SELECT 'customers', 'duplicate',
  (SELECT count(*) FROM cust_class WHERE reason IS NULL) - (SELECT count(*) FROM customers)"""

STAGE_TRANSACTIONS_SQL = "SELECT * FROM txn_lines"

PARSE_TRANSACTION_TIMES_SQL = WAREHOUSE_CTES + """
SELECT ingest_seq, transaction_date, sale_ts FROM parsed"""

TRANSACTION_REJECTS_SQL = WAREHOUSE_CTES + """
SELECT ingest_seq, order_id, transaction_date, product_id, quantity, customer_id, reason
FROM classified WHERE reason IS NOT NULL"""

UNMATCHED_TRANSACTIONS_SQL = WAREHOUSE_CTES + """
SELECT ingest_seq, order_id, transaction_date, product_id, quantity, customer_id,
       missing_product, missing_customer
FROM classified WHERE reason IS NULL AND (missing_product OR missing_customer)"""

ENRICHED_TRANSACTIONS_SQL = WAREHOUSE_CTES + "SELECT * EXCLUDE (load_id) FROM enriched"

DEDUP_TRANSACTIONS_SQL = WAREHOUSE_CTES + "SELECT * EXCLUDE (load_id) FROM dedup"

FACT_SALES_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_sales"
DIM_PRODUCT_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_product"
DIM_CUSTOMER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_customer"
DIM_SUPPLIER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_supplier"
DIM_STORE_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_store"
DIM_TIME_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_time"

BUILD_WAREHOUSE_SQL = WAREHOUSE_CTES + """
SELECT 'dim_product' AS table_name, count(*) AS row_count FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales"""

LOAD_AUDIT_SQL = WAREHOUSE_CTES + """
SELECT 'staged' AS metric, count(*) AS value FROM txn_lines
UNION ALL SELECT 'rejected', count(*) FROM classified WHERE reason IS NOT NULL
UNION ALL SELECT 'unmatched', count(*) FROM classified
  WHERE reason IS NULL AND (missing_product OR missing_customer)
UNION ALL SELECT 'duplicate', (SELECT count(*) FROM enriched) - (SELECT count(*) FROM dedup)
UNION ALL SELECT 'inserted', count(*) FROM fact_sales
UNION ALL SELECT 'updated', 0
UNION ALL SELECT 'products_loaded', count(*) FROM dim_product
UNION ALL SELECT 'customers_loaded', count(*) FROM dim_customer"""

RELOAD_WAREHOUSE_SQL = WAREHOUSE_CTES + """
SELECT 'staged' AS metric, count(*) AS value FROM txn_lines
UNION ALL SELECT 'rejected', count(*) FROM classified WHERE reason IS NOT NULL
UNION ALL SELECT 'unmatched', count(*) FROM classified
  WHERE reason IS NULL AND (missing_product OR missing_customer)
UNION ALL SELECT 'duplicate', (SELECT count(*) FROM enriched) - (SELECT count(*) FROM dedup)
UNION ALL SELECT 'inserted', 0
UNION ALL SELECT 'updated', count(*) FROM fact_sales
UNION ALL SELECT 'products_loaded', 0
UNION ALL SELECT 'customers_loaded', 0"""

SALES_IN_YEAR_SQL = WAREHOUSE_CTES + """
SELECT f.* FROM fact_sales f JOIN dim_time t USING (time_id) WHERE t.year = 2019"""

WIDE_SALES_SQL = WAREHOUSE_CTES + """
SELECT f.order_id, f.product_id, f.customer_id, f.quantity, f.total_sale, p.product_name, p.price,
       c.customer_name, c.gender, s.supplier_name, st.store_name, t.transaction_date, t.year,
       t.quarter, t.month, t.weekend
FROM fact_sales f JOIN dim_product p USING (product_id) JOIN dim_customer c USING (customer_id)
JOIN dim_supplier s USING (supplier_id) JOIN dim_store st USING (store_id)
JOIN dim_time t USING (time_id)"""

BASKET_PAIRS_SQL = WAREHOUSE_CTES + """
SELECT a.order_id, a.product_id AS product_id_a, a.customer_id AS customer_id_a,
       b.product_id AS product_id_b, b.customer_id AS customer_id_b
FROM fact_sales a JOIN fact_sales b ON a.order_id = b.order_id AND a.product_id < b.product_id"""

PRODUCT_AFFINITY_BY_ID_SQL = WAREHOUSE_CTES + """
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS pair_count
FROM fact_sales a JOIN fact_sales b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2"""

TOP_PRODUCTS_SQL = WAREHOUSE_CTES + """
SELECT p.product_name, g.month, g.weekend, g.revenue FROM (
  SELECT f.product_id, t.month, t.weekend, CAST(sum(f.total_sale) AS DECIMAL(20,2)) AS revenue
  FROM fact_sales f JOIN dim_time t USING (time_id) WHERE t.year = 2019
  GROUP BY 1, 2, 3) g JOIN dim_product p USING (product_id)
ORDER BY g.revenue DESC, g.product_id, g.month, g.weekend LIMIT 5"""

STORE_QUARTERLY_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT year, quarter, store_name, CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_revenue
FROM sales WHERE year = 2019 GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

SUPPLIER_CONTRIBUTION_SQL = WAREHOUSE_CTES + """
SELECT store_name, supplier_name, product_name,
       CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_sales_contribution
FROM sales GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

SEASONAL_PRODUCT_SALES_SQL = WAREHOUSE_CTES + """
SELECT CASE WHEN month IN (3, 4, 5) THEN 'Spring' WHEN month IN (6, 7, 8) THEN 'Summer'
            WHEN month IN (9, 10, 11) THEN 'Fall' ELSE 'Winter' END AS season,
       product_name, CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_seasonal_sales
FROM sales GROUP BY 1, 2 ORDER BY 1, 2"""

REVENUE_VOLATILITY_SQL = WAREHOUSE_CTES + """
SELECT store_name, supplier_name, year, month, total_monthly_sales,
       CAST(total_monthly_sales - prev AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0) * 100
         AS revenue_volatility_percentage
FROM (
  SELECT *, lag(total_monthly_sales) OVER (PARTITION BY store_name, supplier_name
                                           ORDER BY year, month) AS prev
  FROM (SELECT store_name, supplier_name, year, month,
               CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_monthly_sales
        FROM sales GROUP BY 1, 2, 3, 4))
ORDER BY 1, 2, 3, 4"""

PRODUCT_AFFINITY_SQL = WAREHOUSE_CTES + """
SELECT pa.product_name AS product_a, pb.product_name AS product_b, count(*) AS pair_count
FROM fact_sales a JOIN fact_sales b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN dim_product pa ON pa.product_id = a.product_id
JOIN dim_product pb ON pb.product_id = b.product_id
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 5"""

REVENUE_ROLLUP_SQL = WAREHOUSE_CTES + """
SELECT year, store_name, supplier_name, product_name,
       CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_revenue
FROM sales GROUP BY ROLLUP (year, store_name, supplier_name, product_name)
ORDER BY year NULLS FIRST, store_name NULLS FIRST, supplier_name NULLS FIRST,
         product_name NULLS FIRST"""

HALF_YEAR_PRODUCT_SALES_SQL = WAREHOUSE_CTES + """
SELECT year, product_name, CASE WHEN month <= 6 THEN 'H1' ELSE 'H2' END AS half_year,
       CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity_sold
FROM sales GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

SALES_SPIKES_SQL = WAREHOUSE_CTES + """
SELECT transaction_date, product_name, total_sale,
       CAST(s AS DOUBLE) / n AS daily_average_sales,
       CAST(total_sale AS DOUBLE) - CAST(s AS DOUBLE) / n AS sales_deviation
FROM (SELECT *, sum(total_sale) OVER (PARTITION BY product_id) AS s,
             count(*) OVER (PARTITION BY product_id) AS n FROM sales)
WHERE total_sale * n > 2 * s
ORDER BY product_name, transaction_date"""

DAILY_SALES_SPIKES_SQL = WAREHOUSE_CTES + """
SELECT transaction_date, product_name, total_sale,
       CAST(s AS DOUBLE) / n AS daily_average_sales,
       CAST(total_sale AS DOUBLE) - CAST(s AS DOUBLE) / n AS sales_deviation
FROM (SELECT d.*, p.product_name, sum(total_sale) OVER (PARTITION BY product_id) AS s,
             count(*) OVER (PARTITION BY product_id) AS n
      FROM (SELECT product_id, transaction_date,
                   CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_sale
            FROM sales GROUP BY 1, 2) d JOIN dim_product p USING (product_id))
WHERE total_sale * n > 2 * s
ORDER BY product_name, transaction_date"""

STORE_QUARTERLY_SALES_VIEW_SQL = WAREHOUSE_CTES + """
SELECT store_name, year, quarter, CAST(sum(total_sale) AS DECIMAL(20,2)) AS total_quarterly_sales
FROM sales GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

LATEST_TRANSACTIONS_SQL = """
SELECT * FROM txn_lines ORDER BY order_id DESC NULLS LAST, ingest_seq LIMIT 50"""

COLUMN_VIOLATIONS_SQL = r"""
WITH pm AS (
  SELECT *, regexp_replace(replace(price, '$', ''), '^\s+|\s+$', '', 'g') AS pcore
  FROM product_master)
SELECT 'product_master' AS table_name, product_id AS row_id, c AS column_name, r AS rule FROM (
  SELECT product_id, 'product_name' c, 'not_null' r FROM pm WHERE product_name IS NULL
  UNION ALL SELECT product_id, 'price', 'not_null' FROM pm WHERE price IS NULL
  UNION ALL SELECT product_id, 'supplier_name', 'not_null' FROM pm WHERE supplier_name IS NULL
  UNION ALL SELECT product_id, 'store_name', 'not_null' FROM pm WHERE store_name IS NULL
  UNION ALL SELECT product_id, 'product_name', 'max_length' FROM pm WHERE length(product_name) > 150
  UNION ALL SELECT product_id, 'supplier_name', 'max_length' FROM pm WHERE length(supplier_name) > 50
  UNION ALL SELECT product_id, 'store_name', 'max_length' FROM pm WHERE length(store_name) > 30
  UNION ALL SELECT product_id, 'price', 'decimal' FROM pm
    WHERE price IS NOT NULL AND NOT regexp_full_match(pcore, '[0-9]{1,8}(\.[0-9]{1,2})?'))
UNION ALL
SELECT 'customer_master', ingest_seq, c, r FROM (
  SELECT ingest_seq, 'customer_id' c, 'not_null' r FROM customer_master WHERE customer_id IS NULL
  UNION ALL SELECT ingest_seq, 'customer_name', 'not_null' FROM customer_master
    WHERE customer_name IS NULL
  UNION ALL SELECT ingest_seq, 'gender', 'not_null' FROM customer_master WHERE gender IS NULL
  UNION ALL SELECT ingest_seq, 'customer_name', 'max_length' FROM customer_master
    WHERE length(customer_name) > 30
  UNION ALL SELECT ingest_seq, 'gender', 'max_length' FROM customer_master
    WHERE length(gender) > 10)"""

FOREIGN_KEY_VIOLATIONS_SQL = WAREHOUSE_CTES + """
SELECT order_id, product_id, customer_id, 'product_id' AS key_name, product_id AS key_value
FROM fact_sales WHERE product_id NOT IN (SELECT product_id FROM dim_product)
UNION ALL SELECT order_id, product_id, customer_id, 'customer_id', customer_id FROM fact_sales
  WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer)
UNION ALL SELECT order_id, product_id, customer_id, 'supplier_id', supplier_id FROM fact_sales
  WHERE supplier_id NOT IN (SELECT supplier_id FROM dim_supplier)
UNION ALL SELECT order_id, product_id, customer_id, 'time_id', time_id FROM fact_sales
  WHERE time_id NOT IN (SELECT time_id FROM dim_time)
UNION ALL SELECT order_id, product_id, customer_id, 'store_id', store_id FROM fact_sales
  WHERE store_id NOT IN (SELECT store_id FROM dim_store)"""

REPEATED_CUSTOMER_IDS_SQL = """
SELECT customer_id, count(*) AS row_count,
       count(DISTINCT (coalesce(customer_name, chr(0) || 'null'), coalesce(gender, chr(0) || 'null')))
         AS variants
FROM customer_master WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

REPEATED_SALE_KEYS_SQL = """
SELECT order_id, product_id, customer_id, count(*) AS row_count, min(ingest_seq) AS first_ingest_seq
FROM txn_lines WHERE order_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

SALE_KEY_CONFLICTS_SQL = WAREHOUSE_CTES + """
SELECT order_id, product_id, customer_id, count(*) AS line_count,
       arg_min(quantity, ingest_seq) AS kept_quantity, arg_max(quantity, ingest_seq) AS last_quantity
FROM enriched GROUP BY 1, 2, 3 HAVING count(*) >= 2 AND count(DISTINCT quantity) > 1"""

SUPPLIER_NAME_CONFLICTS_SQL = WAREHOUSE_CTES + """
SELECT p.supplier_id, p.supplier_name, count(*) AS product_count,
       p.supplier_name = any_value(d.supplier_name) AS chosen
FROM products p JOIN dim_supplier d USING (supplier_id)
WHERE p.supplier_id IN (SELECT supplier_id FROM products GROUP BY 1
                        HAVING count(DISTINCT supplier_name) >= 2)
GROUP BY 1, 2"""

STORE_NAME_CONFLICTS_SQL = WAREHOUSE_CTES + """
SELECT p.store_id, p.store_name, count(*) AS product_count,
       p.store_name = any_value(d.store_name) AS chosen
FROM products p JOIN dim_store d USING (store_id)
WHERE p.store_id IN (SELECT store_id FROM products GROUP BY 1 HAVING count(DISTINCT store_name) >= 2)
GROUP BY 1, 2"""

MIXED_DATE_ORDERS_SQL = WAREHOUSE_CTES + """
SELECT order_id, count(*) AS line_count, count(DISTINCT sale_ts) AS distinct_times,
       min(sale_ts) AS earliest, max(sale_ts) AS latest, arg_min(sale_ts, ingest_seq) AS kept_time
FROM dedup GROUP BY 1 HAVING count(DISTINCT sale_ts) >= 2"""

# Product master after refreshes: the latest accepted refresh row replaces a product.
REFRESH_CTES = WAREHOUSE_CTES + r""",
rf AS (
  SELECT DISTINCT ON (product_id, refresh_id) *,
         regexp_replace(replace(price, '$', ''), '^\s+|\s+$', '', 'g') AS pcore
  FROM product_refresh),
rf2 AS (
  SELECT *, CASE WHEN regexp_full_match(pcore, '[0-9]{1,8}(\.[0-9]{1,2})?')
                 THEN CAST(pcore AS DECIMAL(10,2)) END AS pval FROM rf),
rf_ok AS (
  SELECT product_id, refresh_id, product_name, pval AS price, supplier_id, supplier_name,
         store_id, store_name FROM rf2
  WHERE NOT (product_id IS NULL OR supplier_id IS NULL OR store_id IS NULL
      OR coalesce(regexp_full_match(product_name, '\s*'), true)
      OR coalesce(regexp_full_match(supplier_name, '\s*'), true)
      OR coalesce(regexp_full_match(store_name, '\s*'), true))
    AND pval IS NOT NULL AND length(product_name) <= 150 AND length(supplier_name) <= 50
    AND length(store_name) <= 30),
rf_latest AS (
  SELECT * EXCLUDE (rn, refresh_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY refresh_id DESC) rn FROM rf_ok)
  WHERE rn = 1),
refreshed AS (
  SELECT * FROM products WHERE product_id NOT IN (SELECT product_id FROM rf_latest)
  UNION ALL SELECT * FROM rf_latest)
"""

REFRESH_PRODUCT_MASTER_SQL = REFRESH_CTES + "SELECT * FROM refreshed"

PRICE_CHANGES_SQL = REFRESH_CTES + """
SELECT p.product_id, p.price AS old_price, r.price AS new_price
FROM products p JOIN refreshed r USING (product_id) WHERE p.price <> r.price"""

INSERT_NEW_PRODUCTS_SQL = REFRESH_CTES + """
SELECT * FROM dim_product
UNION ALL
SELECT product_id, product_name, price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY refresh_id) rn FROM rf_ok)
WHERE rn = 1 AND product_id NOT IN (SELECT product_id FROM dim_product)"""

# Loads applied one by one: a key keeps its first load's supplier, store and
# time, and takes the quantity of the first line of its latest load.
INCREMENTAL_LOAD_SQL = WAREHOUSE_CTES + """
SELECT f.order_id, f.product_id, f.customer_id, f.supplier_id, f.time_id, f.store_id,
       l.quantity, l.total_sale
FROM fact_sales f JOIN (
  SELECT order_id, product_id, customer_id,
         arg_min(quantity, (-load_id, ingest_seq)) AS quantity,
         arg_min(total_sale, (-load_id, ingest_seq)) AS total_sale
  FROM enriched GROUP BY 1, 2, 3) l USING (order_id, product_id, customer_id)"""

LOAD_RECONCILIATION_SQL = WAREHOUSE_CTES + """,
per_load AS (
  SELECT load_id, count(*) AS staged,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
         count(*) FILTER (WHERE reason IS NULL AND (missing_product OR missing_customer))
           AS unmatched,
         count(*) FILTER (WHERE reason IS NULL AND NOT missing_product AND NOT missing_customer)
           AS loadable
  FROM classified GROUP BY 1),
keys AS (
  SELECT DISTINCT load_id, order_id, product_id, customer_id FROM enriched),
firsts AS (
  SELECT *, min(load_id) OVER (PARTITION BY order_id, product_id, customer_id) AS first_load
  FROM keys),
kept AS (
  SELECT load_id, count(*) AS kept, count(*) FILTER (WHERE load_id = first_load) AS inserted
  FROM firsts GROUP BY 1)
SELECT p.load_id, p.staged, p.rejected, p.unmatched,
       p.loadable - coalesce(k.kept, 0) AS duplicate, coalesce(k.inserted, 0) AS inserted,
       coalesce(k.kept, 0) - coalesce(k.inserted, 0) AS updated
FROM per_load p LEFT JOIN kept k USING (load_id) ORDER BY 1"""

# Fact over loads up to 150, merged with the first line of every key in later loads.
UPSERT_SALES_SQL = WAREHOUSE_CTES + """,
early AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id, customer_id
                                              ORDER BY ingest_seq) rn
                 FROM enriched WHERE load_id <= 150) WHERE rn = 1),
late AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id, customer_id
                                              ORDER BY ingest_seq) rn
                 FROM enriched WHERE load_id > 150) WHERE rn = 1)
SELECT coalesce(e.order_id, l.order_id) AS order_id,
       coalesce(e.product_id, l.product_id) AS product_id,
       coalesce(e.customer_id, l.customer_id) AS customer_id,
       coalesce(e.supplier_id, l.supplier_id) AS supplier_id,
       coalesce(e.order_id, l.order_id) AS time_id,
       coalesce(e.store_id, l.store_id) AS store_id,
       CASE WHEN l.order_id IS NOT NULL THEN l.quantity ELSE e.quantity END AS quantity,
       CASE WHEN l.order_id IS NOT NULL THEN l.total_sale ELSE e.total_sale END AS total_sale
FROM early e FULL OUTER JOIN late l
  ON e.order_id = l.order_id AND e.product_id = l.product_id AND e.customer_id = l.customer_id"""

# Baskets (distinct products of an order) and every product set of size 2-4
# contained in at least t = max(5, ceil(0.001 x orders)) baskets.
FREQUENT_SETS_CTES = WAREHOUSE_CTES + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM fact_sales),
thr AS (SELECT greatest(5, CAST(ceil(0.001 * count(DISTINCT order_id)) AS BIGINT)) AS t,
               count(DISTINCT order_id) AS n_orders FROM baskets),
singles AS (SELECT product_id, count(*) AS support FROM baskets GROUP BY 1),
fb AS (SELECT * FROM baskets
       WHERE product_id IN (SELECT product_id FROM singles WHERE support >= (SELECT t FROM thr))),
o2 AS (SELECT a.order_id, a.product_id AS p1, b.product_id AS p2
       FROM fb a JOIN fb b ON a.order_id = b.order_id AND a.product_id < b.product_id),
s2 AS (SELECT p1, p2, count(*) AS support FROM o2 GROUP BY 1, 2
       HAVING count(*) >= (SELECT t FROM thr)),
o3 AS (SELECT o.order_id, o.p1, o.p2, c.product_id AS p3
       FROM o2 o JOIN s2 USING (p1, p2) JOIN fb c ON c.order_id = o.order_id AND c.product_id > o.p2),
s3 AS (SELECT p1, p2, p3, count(*) AS support FROM o3 GROUP BY 1, 2, 3
       HAVING count(*) >= (SELECT t FROM thr)),
o4 AS (SELECT o.order_id, o.p1, o.p2, o.p3, d.product_id AS p4
       FROM o3 o JOIN s3 USING (p1, p2, p3)
       JOIN fb d ON d.order_id = o.order_id AND d.product_id > o.p3),
s4 AS (SELECT p1, p2, p3, p4, count(*) AS support FROM o4 GROUP BY 1, 2, 3, 4
       HAVING count(*) >= (SELECT t FROM thr)),
sets AS (
  SELECT [p1, p2] AS products, 2 AS set_size, support FROM s2
  UNION ALL SELECT [p1, p2, p3], 3, support FROM s3
  UNION ALL SELECT [p1, p2, p3, p4], 4, support FROM s4)
"""

FREQUENT_PRODUCT_SETS_SQL = FREQUENT_SETS_CTES + "SELECT * FROM sets"

ASSOCIATION_RULES_SQL = FREQUENT_SETS_CTES + """,
supports AS (
  SELECT [product_id] AS items, support FROM singles
  UNION ALL SELECT products, support FROM sets),
rules AS (
  SELECT list_filter(s.products, lambda x: x <> y.consequent) AS antecedent, y.consequent, s.support
  FROM sets s, LATERAL (SELECT unnest(s.products) AS consequent) y)
SELECT r.antecedent, r.consequent, r.support,
       CAST(r.support AS DOUBLE) / a.support AS confidence,
       (CAST(r.support AS DOUBLE) / a.support)
         / (CAST(c.support AS DOUBLE) / (SELECT n_orders FROM thr)) AS lift
FROM rules r JOIN supports a ON a.items = r.antecedent
JOIN singles c ON c.product_id = r.consequent
WHERE CAST(r.support AS DOUBLE) / a.support >= 0.2"""

STORE_DAILY_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT store_name, transaction_date, CAST(sum(total_sale) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT order_id) AS orders, count(*) AS sale_lines
FROM sales GROUP BY 1, 2 ORDER BY 1, 2"""

CUSTOMER_PURCHASE_SUMMARY_SQL = WAREHOUSE_CTES + """
SELECT f.customer_id, c.customer_name, count(DISTINCT f.order_id) AS orders,
       count(*) AS sale_lines, CAST(sum(f.total_sale) AS DECIMAL(20,2)) AS revenue,
       min(t.transaction_date) AS first_sale_date, max(t.transaction_date) AS last_sale_date
FROM fact_sales f JOIN dim_time t USING (time_id) JOIN dim_customer c USING (customer_id)
GROUP BY 1, 2"""

# The whole load again with the refreshed product master, merged into the
# first load's fact: stored keys keep their foreign keys and take the new
# kept line's quantity and amount; newly matching keys are inserted.
RELOAD_WITH_MASTER_REFRESH_SQL = REFRESH_CTES + """,
joined2 AS (
  SELECT l.*, p.price, p.supplier_id, p.store_id,
         p.product_id IS NULL AS missing_product, c.customer_id IS NULL AS missing_customer,
         CAST(l.quantity AS DECIMAL(10,0)) * p.price AS amount
  FROM parsed l LEFT JOIN refreshed p ON l.product_id = p.product_id
  LEFT JOIN customers c ON l.customer_id = c.customer_id),
enriched2 AS (
  SELECT * FROM joined2
  WHERE order_id IS NOT NULL AND sale_ts IS NOT NULL AND NOT missing_product
    AND NOT missing_customer AND abs(amount) < 100000000),
dedup2 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, product_id, customer_id
                                              ORDER BY ingest_seq) AS rn FROM enriched2)
  WHERE rn = 1)
SELECT coalesce(f.order_id, d.order_id) AS order_id,
       coalesce(f.product_id, d.product_id) AS product_id,
       coalesce(f.customer_id, d.customer_id) AS customer_id,
       CASE WHEN f.order_id IS NOT NULL THEN f.supplier_id ELSE d.supplier_id END AS supplier_id,
       coalesce(f.time_id, d.order_id) AS time_id,
       CASE WHEN f.order_id IS NOT NULL THEN f.store_id ELSE d.store_id END AS store_id,
       CASE WHEN d.order_id IS NOT NULL THEN d.quantity ELSE f.quantity END AS quantity,
       CASE WHEN d.order_id IS NOT NULL THEN CAST(d.amount AS DECIMAL(10,2))
            ELSE f.total_sale END AS total_sale
FROM fact_sales f FULL OUTER JOIN dedup2 d
  ON f.order_id = d.order_id AND f.product_id = d.product_id AND f.customer_id = d.customer_id"""

# Product ids on two or more lines of one delivery.
PRODUCT_KEY_REPEATS_SQL = """
SELECT delivery_id, product_id, count(*) AS row_count FROM product_delivery
WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

# The weekly loads without one of them.
WITHDRAWN_LOAD_SQL = INCREMENTAL_LOAD_SQL.replace(
    "FROM txn_lines t)", "FROM txn_lines t WHERE load_id <> 150)")

# Lines whose time is only readable in another form, for sale keys that the fact lacks.
RECOVERED_SALES_SQL = WAREHOUSE_CTES + r""",
cut AS (
  SELECT *, trim(transaction_date, ' ') AS core FROM classified WHERE reason = 'bad_date'),
fields AS (
  SELECT *, string_split_regex(core, '[-/ :]') AS f,
    regexp_full_match(core, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') AS iso FROM cut
  WHERE regexp_full_match(core, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
     OR regexp_full_match(core, '[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4}) [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')),
again AS (
  SELECT *, CASE WHEN iso THEN try_strptime(core, '%Y-%m-%d %H:%M')
    ELSE try_strptime(f[1] || '/' || f[2] || '/' || CASE WHEN length(f[3]) = 2 THEN '20' ELSE '' END || f[3] || ' '
                      || f[4] || ':' || f[5] || ':' || coalesce(f[6], '00'), '%m/%d/%Y %H:%M:%S') END AS ts
  FROM fields)
SELECT order_id, product_id, customer_id, supplier_id, order_id AS time_id, store_id, quantity,
       CAST(amount AS DECIMAL(10,2)) AS total_sale, ts AS sale_ts
FROM again WHERE ts IS NOT NULL AND NOT missing_product AND NOT missing_customer AND abs(amount) < 100000000
  AND NOT EXISTS (SELECT 1 FROM fact_sales s WHERE s.order_id = again.order_id
                  AND s.product_id = again.product_id AND s.customer_id = again.customer_id)
QUALIFY row_number() OVER (PARTITION BY order_id, product_id, customer_id ORDER BY ingest_seq) = 1"""

# Every load's own change: each sale key beside its amount after the load before.
REVENUE_CHANGES_SQL = WAREHOUSE_CTES + """,
per_load AS (
  SELECT load_id, order_id, product_id, customer_id, arg_min(total_sale, ingest_seq) AS amount,
         arg_min(store_id, ingest_seq) AS store_id
  FROM enriched GROUP BY 1, 2, 3, 4),
changes AS (
  SELECT *, lag(amount) OVER (PARTITION BY order_id, product_id, customer_id ORDER BY load_id) AS before
  FROM per_load),
first_times AS (
  SELECT order_id, arg_min(sale_ts, (load_id, ingest_seq)) AS ts FROM enriched GROUP BY 1)
SELECT load_id, store_name, CAST(year(ts) AS INT) AS year, CAST(quarter(ts) AS INT) AS quarter,
       count(*) FILTER (WHERE before IS NULL) AS new_sales,
       count(*) FILTER (WHERE before IS NOT NULL) AS corrected_sales,
       CAST(sum(amount - coalesce(before, 0)) AS DECIMAL(20,2)) AS revenue_change
FROM changes JOIN first_times USING (order_id) JOIN dim_store USING (store_id)
WHERE before IS NULL OR before <> amount GROUP BY 1, 2, 3, 4"""

# One warehouse as of the close of each quarter, beside the one of all lines.
QUARTER_RESTATEMENT_SQL = WAREHOUSE_CTES + """,
quarters AS (
  SELECT DISTINCT CAST(date_trunc('quarter', sale_ts) AS TIMESTAMP) AS q FROM enriched),
staged AS (
  SELECT e.*, t.staged_at AT TIME ZONE 'UTC' AS staged_at FROM enriched e JOIN txn_lines t USING (ingest_seq)),
as_of AS (
  SELECT q, s.* FROM quarters JOIN staged s ON s.staged_at < q + INTERVAL 3 MONTH
  UNION ALL SELECT NULL, s.* FROM staged s),
order_times AS (
  SELECT q, order_id, date_trunc('quarter', arg_min(sale_ts, (load_id, ingest_seq))) AS oq FROM as_of GROUP BY 1, 2),
facts AS (
  SELECT q, order_id, product_id, customer_id, arg_min(total_sale, (-load_id, ingest_seq)) AS amount,
         any_value(store_id) AS store_id
  FROM as_of GROUP BY 1, 2, 3, 4),
placed AS (
  SELECT f.*, t.oq FROM facts f JOIN order_times t ON t.order_id = f.order_id AND t.q IS NOT DISTINCT FROM f.q),
closed AS (
  SELECT store_name, q, sum(amount) AS revenue FROM placed JOIN dim_store USING (store_id) WHERE oq = q GROUP BY 1, 2),
final AS (
  SELECT store_name, p.oq, sum(p.amount) AS revenue, count(*) FILTER (WHERE c.amount IS NULL) AS late_sales,
         count(*) FILTER (WHERE c.amount <> p.amount) AS changed_sales
  FROM placed p JOIN dim_store USING (store_id)
  LEFT JOIN facts c ON c.q = p.oq AND c.order_id = p.order_id AND c.product_id = p.product_id AND c.customer_id = p.customer_id
  WHERE p.q IS NULL GROUP BY 1, 2)
SELECT f.store_name, CAST(year(oq) AS INT) AS year, CAST(quarter(oq) AS INT) AS quarter,
       CAST(coalesce(c.revenue, 0) AS DECIMAL(20,2)) AS closed_revenue, CAST(f.revenue AS DECIMAL(20,2)) AS final_revenue,
       late_sales, changed_sales
FROM final f LEFT JOIN closed c ON c.store_name = f.store_name AND c.q = f.oq"""

# Two whole builds, the second with the refreshed products, compared table by table.
_ACCEPTED_PRODUCTS = WAREHOUSE_CTES[WAREHOUSE_CTES.index("products AS ("):WAREHOUSE_CTES.index("cust_class AS (")]
_REFRESHED_BUILD = WAREHOUSE_CTES.replace(
    _ACCEPTED_PRODUCTS, f"products AS ({REFRESH_CTES} SELECT * FROM refreshed),\n")
_COMPARED = {
    "dim_product": (["product_id"], ["product_name", "price"]),
    "dim_customer": (["customer_id"], ["customer_name", "gender"]),
    "dim_supplier": (["supplier_id"], ["supplier_name"]),
    "dim_store": (["store_id"], ["store_name"]),
    "dim_time": (["time_id"], ["transaction_date", "weekend", "time_of_day", "half_of_year", "month", "quarter", "year"]),
    "fact_sales": (["order_id", "product_id", "customer_id"],
                   ["supplier_id", "time_id", "store_id", "quantity", "total_sale"]),
}
COMPARED_WAREHOUSES_SQL = "SELECT * FROM (" + " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, [{', '.join(key)}] AS row_key,
       CASE WHEN n.here IS NULL THEN 'removed' WHEN o.here IS NULL THEN 'added' ELSE 'changed' END AS difference,
       CASE WHEN n.here AND o.here THEN [c FOR c IN [{', '.join(
           f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in values)}] IF c IS NOT NULL]
       ELSE [] END AS changed_columns
FROM ({WAREHOUSE_CTES} SELECT *, true AS here FROM {name}) o
FULL JOIN ({_REFRESHED_BUILD} SELECT *, true AS here FROM {name}) n USING ({', '.join(key)})"""
    for name, (key, values) in _COMPARED.items()) + ") WHERE difference <> 'changed' OR len(changed_columns) > 0"

# Supplier ids reached from each other through shared names, and their revenue.
CONSOLIDATED_SUPPLIERS_SQL = WAREHOUSE_CTES.replace("WITH", "WITH RECURSIVE", 1) + """,
named AS (SELECT DISTINCT supplier_id, supplier_name FROM products),
reached AS (
  SELECT supplier_id, supplier_id AS other FROM named
  UNION
  SELECT r.supplier_id, b.supplier_id FROM reached r
  JOIN named a ON a.supplier_id = r.other JOIN named b ON b.supplier_name = a.supplier_name),
company AS (SELECT supplier_id, min(other) AS company_id FROM reached GROUP BY supplier_id)
SELECT company_id, list_sort(list(DISTINCT supplier_id)) AS supplier_ids,
       list_sort(list(DISTINCT supplier_name)) AS supplier_names,
       CAST(coalesce((SELECT sum(total_sale) FROM fact_sales f JOIN company c USING (supplier_id)
                      WHERE c.company_id = company.company_id), 0) AS DECIMAL(20,2)) AS total_revenue
FROM company JOIN named USING (supplier_id) GROUP BY company_id"""

# First arrived lines of the sale keys, without those staged in the last day of the feed.
SETTLED_SALES_SQL = WAREHOUSE_CTES + """
SELECT d.* EXCLUDE (load_id) FROM dedup d JOIN txn_lines USING (ingest_seq)
WHERE staged_at <= (SELECT max(staged_at) - INTERVAL 1 DAY FROM enriched JOIN txn_lines USING (ingest_seq))"""
