"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from tillhouse.models.duckdb_sql import SHARED_CTES, cleaned_customer

STREAM_TRANSACTIONS_FACT = """
SELECT id || '-' || generate_subscripts(items, 1) AS transaction_item_id, id AS transaction_id,
       customer.id AS customer_id, store_id, date AS transaction_date, unnest(items).product_id AS product_id,
       unnest(items).price AS item_price, list_sum([item.price FOR item IN items])::DECIMAL(20, 2) AS total_price
FROM (SELECT DISTINCT id, date, store_id, items, customer FROM staged_transactions WHERE id IS NOT NULL)"""

STREAM_CUSTOMERS_UPSERT = f"""{SHARED_CTES}
SELECT {cleaned_customer()}, arrival_no, first_batch
FROM newest_customers
JOIN (SELECT customer_id, min(batch_date) AS first_batch FROM journal GROUP BY ALL) USING (customer_id)"""

STREAM_BASKET_PRICING = f"""{SHARED_CTES}
SELECT basket_no, id,
       CASE WHEN coalesce(len(product_ids), 0) = 0 THEN 'empty' WHEN rate_date IS NULL THEN 'date'
            WHEN rate IS NULL THEN 'rate' WHEN prices IS NULL THEN 'product' ELSE 'priced' END AS status,
       store_id, list_sum(prices)::DECIMAL(20, 2) AS total
FROM dated_baskets LEFT JOIN rates USING (rate_date) LEFT JOIN priced_baskets USING (basket_no)"""

STREAM_STORE_REVENUE = f"""{SHARED_CTES},
timely AS (
    SELECT DISTINCT ON (id) * FROM journal WHERE id IS NOT NULL AND batch_date - sale_date <= 7
    ORDER BY id, arrival_no DESC
)
SELECT date_trunc('week', sale_date)::DATE AS week_start, store_id, count(*) AS transactions,
       sum(amount)::DECIMAL(20, 2) AS revenue
FROM timely GROUP BY ALL"""

STREAM_CARD_VELOCITY = f"""{SHARED_CTES}
SELECT replace(customer.card_number, ' ', '') AS card, sale_date - age::INT AS window_start,
       count(DISTINCT id) AS transactions, count(DISTINCT customer_id) AS customers
FROM journal, range(7) ages(age)
WHERE id IS NOT NULL AND sale_date IS NOT NULL AND card <> '' GROUP BY ALL HAVING transactions >= 3"""

STREAM_CUSTOMER_SPELLS = f"""{SHARED_CTES},
gaps AS (
    SELECT customer_id, id, sale_date,
           sale_date - lag(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS gap
    FROM journal WHERE id IS NOT NULL AND customer_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT customer_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(DISTINCT sale_date) AS active_days, count(DISTINCT id) AS transactions
FROM (SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY customer_id ORDER BY sale_date) AS spell FROM gaps)
GROUP BY customer_id, spell"""
