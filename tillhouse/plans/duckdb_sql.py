"""DuckDB SQL reference queries for the output of the warehouse jobs."""

from tillhouse.models.duckdb_sql import (
    SHARED_CTES,
    cleaned_customer,
    phone_extension,
    format_phone,
    month_start,
)

_CUTOVER = "DATE '2025-01-01'"
_DIMENSION_ROW = cleaned_customer("if(id IS NULL, NULL, customer.phone)")
_BEFORE_MARKER = "if(contains(customer.phone, 'x'), split_part(customer.phone, 'x', 1), customer.phone[:0])"
_LINE = "id AS transaction_id, customer_id, store_id, date AS transaction_date, product_id, price AS item_price"


def _fact_line_sql(partition_keys: str, order: str = "arrival_no") -> str:
    line_number = (
        f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY position, {order})"
    )
    total_price = f"sum(price) OVER (PARTITION BY {partition_keys})"
    return f"id || '-' || {line_number} AS transaction_item_id, {_LINE}, {total_price}::DECIMAL(20, 2) AS total_price"


def _customer_id_ctes(baskets_query: str) -> str:
    return f"""
    recognised AS (
        SELECT *,
               (SELECT min(customer_id) FROM known_customers known
                WHERE known.card_number = nullif(basket.card_number, '')) AS known_id,
               if(card_number <> '', min(basket_no) OVER (PARTITION BY card_number), basket_no) AS first_no
        FROM ({baskets_query}) basket
    ),
    identified AS (
        SELECT *, coalesce(known_id, (SELECT coalesce(max(customer_id), 0) FROM known_customers)
                           + dense_rank() OVER (PARTITION BY known_id ORDER BY first_no)) AS customer_id
        FROM recognised
    )"""


_FEED = _customer_id_ctes("FROM open_baskets JOIN priced_baskets USING (basket_no)")
_ID_PHONES = f"""
    id_rows AS (
        SELECT DISTINCT id, contains(customer.phone, 'x') AS marked, {phone_extension("customer.phone")} AS extension,
               {format_phone(_BEFORE_MARKER)} AS with_extension, {format_phone("customer.phone")} AS without_extension
        FROM staged_transactions
    ),
    id_phones AS (
        SELECT DISTINCT id, if(own.marked, other.with_extension, other.without_extension) AS phone
        FROM id_rows own JOIN id_rows other USING (id)
    )"""

TRANSACTIONS_FACT = f"{SHARED_CTES} SELECT {_fact_line_sql('id')} FROM journal_lines"

TRANSACTIONS_FACT_APPEND = f"{SHARED_CTES} SELECT batch_date, {_fact_line_sql('batch_date, id')} FROM journal_lines"

TRANSACTIONS_FACT_MERGE = (
    f"{SHARED_CTES} SELECT {_fact_line_sql('id')}, arrival_no FROM standing_lines"
)

FLATTENED_ITEMS = f"""{SHARED_CTES}
SELECT id AS transaction_id, customer_id, store_id, date AS transaction_date, (position - 1)::INT AS item_id,
       product_id, price AS item_price
FROM journal_lines"""

CUSTOMERS_DIM = f"SELECT DISTINCT {_DIMENSION_ROW} FROM staged_transactions"

CUSTOMERS_DIM_APPEND = f"""
SELECT DISTINCT batch_date, {_DIMENSION_ROW} FROM staged_transactions
UNION ALL SELECT NULL, * FROM known_customers"""

PHONE_VARIANTS = f"""
SELECT id AS transaction_id, customer.phone AS raw_phone,
       {format_phone(_BEFORE_MARKER)} AS with_extension, {format_phone("customer.phone")} AS without_extension,
       if(contains(raw_phone, 'x'), with_extension, without_extension) AS phone,
       {phone_extension("customer.phone")} AS extension
FROM staged_transactions"""

FORMAT_PHONE_JOINED = (
    f"WITH {_ID_PHONES} SELECT id AS transaction_id, phone FROM id_phones"
)

CUSTOMERS_DIM_JOINED = f"""
WITH {_ID_PHONES}
SELECT DISTINCT customer_id, first_name, last_name, email, id_phones.phone, extensions.extension, address, card_number
FROM (SELECT DISTINCT id, {cleaned_customer()} FROM staged_transactions)
LEFT JOIN (SELECT DISTINCT id, extension FROM id_rows) extensions USING (id)
LEFT JOIN id_phones USING (id)"""

PRODUCT_DIM = f"""{SHARED_CTES}
SELECT product_id, product_name, brand, category, list_price AS price_inr,
       coalesce(nullif(trim(primary_color, '"'), ''), 'NA') AS primary_color,
       (SELECT count(*) FROM product_catalog listed WHERE listed.product_id = listings.product_id) AS listings
FROM listings WHERE product_id <> ''"""

DAILY_CROSS_RATES = f"""{SHARED_CTES}
SELECT rate_date, strftime(rate_date, '%Y%m%d') AS date_key, cad.quote::DOUBLE AS eur_cad, inr.quote::DOUBLE AS eur_inr,
       rate AS inr_to_cad,
       CASE WHEN status <> 200 THEN 'status' WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'body'
            WHEN rate IS NULL THEN 'rate' END AS problem
FROM answers LEFT JOIN rates USING (rate_date)
LEFT JOIN (FROM quotes WHERE currency = 'cad') cad USING (rate_date)
LEFT JOIN (FROM quotes WHERE currency = 'inr') inr USING (rate_date)"""

CONVERT_CURRENCY = f"""{SHARED_CTES}
SELECT basket_no, position::INT AS position, product_id, rate_date, list_price AS price_inr, rate, price AS price_cad,
       CASE WHEN rate_date IS NULL THEN 'date' WHEN rate IS NULL THEN 'rate' WHEN row_no IS NULL THEN 'product'
            WHEN list_price IS NULL THEN 'price' WHEN price IS NULL THEN 'overflow' END AS problem
FROM basket_items"""

PRICE_HELD_BASKETS = f"""{SHARED_CTES},
held AS (
    SELECT basket_no, id, product_ids, basket.rate_date - known.rate_date AS age,
           CASE WHEN age <= 3 THEN known.rate END AS last_rate
    FROM (FROM dated_baskets ANTI JOIN rates USING (rate_date) WHERE rate_date IS NOT NULL) basket
    ASOF LEFT JOIN rates known ON basket.rate_date >= known.rate_date
),
repriced AS (
    SELECT basket_no, list(round(list_price::DECIMAL(20, 2) * last_rate, 2)::DECIMAL(10, 2) ORDER BY position) AS prices
    FROM (SELECT *, generate_subscripts(product_ids, 1) AS position, unnest(product_ids) AS product_id FROM held)
    LEFT JOIN listings USING (product_id)
    WHERE last_rate IS NOT NULL GROUP BY basket_no HAVING count(list_price) = count(*)
)
SELECT basket_no, id, CASE WHEN last_rate IS NOT NULL THEN age::INT END AS age_days,
       CASE WHEN coalesce(len(product_ids), 0) = 0 THEN 'empty' WHEN last_rate IS NULL THEN 'rate'
            WHEN prices IS NULL THEN 'product' ELSE 'priced' END AS status, prices
FROM held LEFT JOIN repriced USING (basket_no)"""

MAX_CUSTOMER_ID = """
SELECT coalesce(max(customer_id), 0) AS max_customer_id, max_customer_id + 1 AS next_customer_id FROM known_customers"""

ALLOCATE_CUSTOMER_IDS = f"""
WITH {_customer_id_ctes("FROM open_baskets")}
SELECT basket_no, customer_id,
       CASE WHEN known_id IS NOT NULL THEN 'known' WHEN basket_no = first_no THEN 'new' ELSE 'returning' END AS origin
FROM identified"""

_IS_HOUSE = r"regexp_matches(address, 'Québec|QC') AND NOT regexp_matches(address, 'Suite|Apt\.')"
_EMAIL = r"regexp_replace(name, '[\t-\r\x{85}\pZ]', '', 'g') || '@email.com'"

CLEAN_ADDRESSES = f"""
SELECT basket_no, id, replace(address, chr(10), ', ') AS address FROM open_baskets WHERE {_IS_HOUSE}"""

DERIVE_EMAILS = f"""
SELECT {_EMAIL} AS email, count(*) AS baskets, count(DISTINCT name) AS spellings,
       count(DISTINCT nullif(card_number, '')) AS cards, cards > 1 AS shared
FROM open_baskets WHERE name IS NOT NULL GROUP BY email"""

PRODUCE_TRANSACTION_FEED = f"""{SHARED_CTES}, {_FEED}
SELECT id, date, store_id, product_ids, prices, customer_id, name, {_EMAIL} AS email,
       CASE WHEN {_IS_HOUSE} THEN replace(address, chr(10), ', ') END AS address, phone, card_number
FROM identified"""

DAILY_RUN_END_TO_END = f"""{SHARED_CTES}, {_FEED}
SELECT {_fact_line_sql("id", "basket_no")}
FROM (SELECT *, generate_subscripts(prices, 1) AS position, unnest(product_ids) AS product_id, unnest(prices) AS price
      FROM identified)"""

DEV_VIEWS_REFRESH = f"""{SHARED_CTES}
SELECT load_no, count(arrival_no) AS staged_rows, count({phone_extension("customer.phone")}) AS extension_rows,
       count(DISTINCT customer_id) AS dim_customers, coalesce(sum(len(items)), 0)::BIGINT AS fact_rows,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS fact_revenue
FROM (VALUES (1), (2)) loads(load_no) LEFT JOIN journal ON load_no = if(batch_date < {_CUTOVER}, 1, 2)
GROUP BY load_no"""

DAILY_RUN_RESTART = f"""{SHARED_CTES}
SELECT if(batch_date < {_CUTOVER}, 1, 2) AS run_no, customer_id,
       count(DISTINCT (first_name, last_name, email, phone, extension, address, card_number)) AS dim_rows,
       coalesce(sum(len(items)), 0)::BIGINT AS fact_rows, sum(amount)::DECIMAL(20, 2) AS revenue
FROM (SELECT batch_date, items, amount, {_DIMENSION_ROW} FROM journal) GROUP BY ALL"""

CUSTOMERS_DIM_UPSERT = f"""{SHARED_CTES}
SELECT {cleaned_customer()},
       if(customer.id IN (SELECT customer_id FROM known_customers), 'replaced', 'inserted') AS action
FROM newest_customers
UNION ALL SELECT *, 'kept' FROM known_customers ANTI JOIN newest_customers USING (customer_id)"""

CUSTOMERS_DIM_HISTORY = f"""{SHARED_CTES},
states AS (
    SELECT DISTINCT ON (customer_id, batch_date) * FROM journal WHERE customer_id IS NOT NULL
    ORDER BY customer_id, batch_date, arrival_no DESC
),
changes AS (
    FROM states QUALIFY customer IS DISTINCT FROM lag(customer) OVER (PARTITION BY customer_id ORDER BY batch_date)
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version, customer.* EXCLUDE (id), batch_date AS valid_from,
       lead(batch_date) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_time AS (PARTITION BY customer_id ORDER BY batch_date)"""

EXPORT_TRANSACTIONS_NDJSON = """
SELECT batch_date, id, date, store_id, [item.product_id FOR item IN items] AS product_ids,
       [item.price FOR item IN items] AS prices, customer.id AS customer_id, customer.* EXCLUDE (id)
FROM staged_transactions"""

FACT_COMPACTION = f"""{SHARED_CTES}
SELECT {month_start("sale_date")} AS sale_month, count(*) AS line_count, count(DISTINCT id) AS transactions,
       count(DISTINCT batch_date) AS batches, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM journal_lines GROUP BY ALL"""

LATE_REVENUE_RESTATEMENT = f"""{SHARED_CTES},
closed AS (
    SELECT DISTINCT ON (id) * FROM journal WHERE id IS NOT NULL AND batch_date < {_CUTOVER} ORDER BY id, arrival_no DESC
)
SELECT sale_date, store_id,
       count(*) FILTER (is_old) AS old_transactions, count(*) FILTER (NOT is_old) AS new_transactions,
       sum(if(is_old, amount, 0))::DECIMAL(20, 2) AS old_revenue,
       sum(if(is_old, 0, amount))::DECIMAL(20, 2) AS new_revenue
FROM (SELECT *, true AS is_old FROM closed UNION ALL SELECT *, false FROM standing)
WHERE sale_date < {_CUTOVER}
GROUP BY ALL HAVING old_transactions <> new_transactions OR old_revenue <> new_revenue"""

SALES_WIDE_TABLE = f"""{SHARED_CTES}
SELECT line.id AS transaction_id, position::INT AS position, line.sale_date, line.store_id, customer_id, product_id,
       price AS item_price, product_name, brand, category,
       split_part(buyer.customer.name, ' ', 1) AS first_name, split_part(buyer.customer.name, ' ', 2) AS last_name,
       buyer.customer.email AS email, buyer.customer.address AS address
FROM standing_lines line
LEFT JOIN (FROM listings WHERE product_id <> '') USING (product_id)
LEFT JOIN newest_customers buyer USING (customer_id)"""

WITHDRAW_BATCHES = f"""{SHARED_CTES},
remaining AS (
    SELECT DISTINCT ON (id) * FROM journal WHERE batch_date NOT BETWEEN '2024-12-01' AND '2024-12-31'
    ORDER BY id, arrival_no DESC
)
SELECT id AS transaction_id,
       CASE WHEN remaining.arrival_no = standing.arrival_no THEN 'kept'
            WHEN remaining.arrival_no IS NULL THEN 'removed' ELSE 'restored' END AS action,
       remaining.arrival_no, remaining.customer_id, coalesce(len(remaining.items), 0) AS line_count,
       coalesce(remaining.amount, 0)::DECIMAL(20, 2) AS revenue
FROM standing LEFT JOIN remaining USING (id)"""

_DETAILS = (
    "name",
    "first_name",
    "last_name",
    "email",
    "phone",
    "extension",
    "address",
    "card_number",
)

ERASE_CUSTOMERS = f"""{SHARED_CTES},
days AS (
    SELECT DISTINCT ON (customer_id, batch_date) * FROM journal WHERE customer_id IS NOT NULL
    ORDER BY customer_id, batch_date, arrival_no DESC
),
stored AS (
    SELECT 'staging' AS table_name, customer_id, arrival_no, unnest(customer) FROM journal
    UNION ALL BY NAME SELECT 'dimension' AS table_name, * FROM known_customers
    UNION ALL BY NAME SELECT 'history' AS table_name, customer_id, batch_date AS valid_from, unnest(customer) FROM (
        FROM days QUALIFY customer IS DISTINCT FROM lag(customer) OVER (PARTITION BY customer_id ORDER BY batch_date)
    )
    UNION ALL BY NAME SELECT 'fact' AS table_name, customer_id, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
    FROM journal_lines GROUP BY customer_id
)
SELECT table_name, customer_id, requested IS NOT NULL AS erased,
       arrival_no, valid_from, {", ".join(f"if(erased, NULL, {name}) AS {name}" for name in _DETAILS)}, revenue
FROM stored LEFT JOIN (SELECT DISTINCT customer_id AS requested FROM erasure_requests) ON requested = customer_id"""
