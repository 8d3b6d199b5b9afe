"""Reference implementations of the reports in DuckDB SQL."""

from tillhouse.models.duckdb_sql import SHARED_CTES, month_start

_MONTH = month_start("sale_date")
_REVENUE = "sum(amount)::DECIMAL(20, 2)"
_LINE_REVENUE = "coalesce(sum(price), 0)::DECIMAL(20, 2)"
_HOLDINGS = """
holdings AS (SELECT DISTINCT id, product_id FROM standing_lines WHERE product_id IS NOT NULL),
all_baskets AS (SELECT count(DISTINCT id) AS n FROM holdings)"""

DAILY_STORE_REVENUE = f"""{SHARED_CTES}
SELECT sale_date, store_id, count(*) AS transactions, coalesce(sum(len(items)), 0)::BIGINT AS units,
       count(DISTINCT customer_id) AS customers, {_REVENUE} AS revenue, max(amount)::DECIMAL(20, 2) AS largest_amount
FROM sales GROUP BY ALL"""

REVENUE_ROLLUP = f"""{SHARED_CTES}
SELECT CASE grouping(sale_year, sale_month, store_id)
           WHEN 0 THEN 'store' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       sale_year, sale_month, store_id, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       {_REVENUE} AS revenue
FROM (SELECT *, year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month FROM sales)
GROUP BY ROLLUP (sale_year, sale_month, store_id) HAVING transactions > 0"""

STORE_REVENUE_TREND = f"""{SHARED_CTES},
days AS (
    SELECT store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sales WHERE store_id IS NOT NULL GROUP BY store_id
),
daily AS (
    SELECT store_id, sale_date, coalesce({_REVENUE}, 0) AS revenue
    FROM days LEFT JOIN sales USING (store_id, sale_date) GROUP BY ALL
)
SELECT *, sum(revenue) OVER (store RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(20, 2) AS revenue_7d,
       (sum(revenue) OVER (store RANGE INTERVAL 13 DAYS PRECEDING) - revenue_7d)::DECIMAL(20, 2) AS previous_7d,
       sum(revenue) OVER (PARTITION BY store_id, {_MONTH} ORDER BY sale_date)::DECIMAL(20, 2) AS month_to_date,
       CASE WHEN previous_7d > 0 THEN revenue_7d::DOUBLE / previous_7d::DOUBLE END AS growth
FROM daily WINDOW store AS (PARTITION BY store_id ORDER BY sale_date)"""

REVENUE_BY_POSTAL_AREA = f"""{SHARED_CTES},
areas AS (
    SELECT customer_id, regexp_extract(customer.address, '([A-Za-z][0-9][A-Za-z]) ?[0-9][A-Za-z][0-9] *$', 1) AS area
    FROM newest_customers
)
SELECT if(area <> '', upper(area), 'unknown') AS postal_area, count(DISTINCT customer_id) AS customers,
       count(*) AS transactions, {_REVENUE} AS revenue
FROM standing LEFT JOIN areas USING (customer_id) GROUP BY ALL"""

REVENUE_BY_CURRENCY = f"""{SHARED_CTES}
SELECT {_MONTH} AS sale_month, quoted.currency, count(*) AS transactions, {_REVENUE} AS revenue_cad,
       sum(amount * quoted.quote::DOUBLE / dollar.quote::DOUBLE) AS revenue
FROM sales JOIN quotes quoted ON quoted.rate_date = sale_date
JOIN quotes dollar ON dollar.rate_date = sale_date AND dollar.currency = 'cad'
GROUP BY ALL"""

_BRIDGE_PARTS = {
    "revenue": "sum(price)",
    "at_first_rate": "sum(constant) FILTER (is_explained)",
    "rate_effect": "sum(expected - constant) FILTER (is_explained)",
    "markdowns": "sum(least(price - expected, 0)) FILTER (is_explained)",
    "overcharges": "sum(greatest(price - expected, 0)) FILTER (is_explained)",
    "refunds": "sum(price) FILTER (price < 0)",
    "unexplained": "sum(price) FILTER (price >= 0 AND NOT is_explained)",
}

REVENUE_BRIDGE = f"""{SHARED_CTES},
valued AS (
    SELECT sale_date, price, round(list_price::DECIMAL(20, 2) * rate, 2) AS expected,
           round(list_price::DECIMAL(20, 2) * (SELECT rate FROM rates ORDER BY rate_date LIMIT 1), 2) AS constant,
           price >= 0 AND expected IS NOT NULL AS is_explained
    FROM standing_lines LEFT JOIN listings USING (product_id) LEFT JOIN rates ON rate_date = sale_date
    WHERE sale_date IS NOT NULL
)
SELECT {_MONTH} AS sale_month,
       {", ".join(f"coalesce({part}, 0)::DECIMAL(20, 2) AS {name}" for name, part in _BRIDGE_PARTS.items())}
FROM valued GROUP BY ALL"""

REFUND_MATCHING = f"""{SHARED_CTES},
lines AS (
    SELECT *, (sale_date, arrival_no, position) AS moment,
           customer_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL AS is_traceable,
           sum(sign(price)) OVER (PARTITION BY customer_id, product_id, is_traceable ORDER BY moment) AS held_after
    FROM standing_lines WHERE price <> 0
)
SELECT refund.id AS transaction_id, refund.position::INT AS position, refund.customer_id, refund.product_id,
       refund.sale_date, -refund.price AS refunded, bought.id AS purchase_id, bought.price AS paid,
       (refund.sale_date - bought.sale_date)::INT AS days_kept,
       CASE WHEN NOT refund.is_traceable THEN 'untraceable' WHEN paid IS NULL THEN 'no_purchase'
            WHEN refunded > paid THEN 'above_price' ELSE 'covered' END AS verdict
FROM (FROM lines WHERE price < 0) refund
LEFT JOIN (FROM lines WHERE price > 0 AND is_traceable) bought
       ON bought.customer_id = refund.customer_id AND bought.product_id = refund.product_id AND refund.is_traceable
      AND bought.moment < refund.moment AND bought.held_after = refund.held_after + 1
QUALIFY row_number() OVER (PARTITION BY refund.id, refund.position ORDER BY bought.moment DESC) = 1"""

TOP_PRODUCTS_BY_MONTH = f"""{SHARED_CTES},
sold AS (
    SELECT {_MONTH} AS sale_month, coalesce(category, 'unknown') AS category, product_id, count(*) AS units,
           {_LINE_REVENUE} AS revenue
    FROM standing_lines LEFT JOIN listings USING (product_id)
    WHERE sale_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
SELECT sale_month, category,
       row_number() OVER (PARTITION BY sale_month, category ORDER BY revenue DESC, product_id)::INT AS place,
       product_id, units, revenue
FROM sold QUALIFY place <= 5"""

BRAND_COLOR_REVENUE = f"""{SHARED_CTES},
sold AS (
    SELECT coalesce(brand, 'unknown') AS brand, coalesce(nullif(lower(trim(primary_color, ' "')), ''), 'na') AS color,
           count(*) AS units, {_LINE_REVENUE} AS revenue
    FROM standing_lines LEFT JOIN listings USING (product_id) GROUP BY ALL
)
SELECT *, CASE WHEN sum(revenue) OVER maker > 0 THEN revenue::DOUBLE / sum(revenue) OVER maker END AS brand_share
FROM sold WINDOW maker AS (PARTITION BY brand)"""

PRODUCT_ABC = f"""{SHARED_CTES},
sold AS (
    SELECT product_id, count(id) AS units, {_LINE_REVENUE} AS revenue
    FROM listings LEFT JOIN standing_lines USING (product_id) GROUP BY ALL
),
earning AS (
    SELECT product_id, sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS so_far, sum(revenue) OVER () AS overall
    FROM sold WHERE revenue > 0
)
SELECT sold.*, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - revenue) * 5 < overall * 4 THEN 'A' WHEN (so_far - revenue) * 20 < overall * 19 THEN 'B'
            WHEN revenue > 0 THEN 'C' WHEN units = 0 THEN 'unsold' ELSE 'no_revenue' END AS abc_class
FROM sold LEFT JOIN earning USING (product_id)"""

PRODUCT_PAIRS = f"""{SHARED_CTES}, {_HOLDINGS},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM holdings)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b, together / a.baskets AS confidence,
       together * n / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b USING (id), all_baskets WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, n HAVING together >= 3"""

CUSTOMER_VALUE = f"""{SHARED_CTES},
bought AS (
    SELECT customer_id, product_id, count(*) AS units FROM standing_lines
    WHERE sale_date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
),
tastes AS (
    SELECT customer_id, count(*) AS products, first(product_id ORDER BY units DESC, product_id) AS favourite_product
    FROM bought GROUP BY ALL
)
SELECT customer_id, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS transactions,
       {_REVENUE} AS revenue, coalesce(products, 0) AS products, favourite_product
FROM customer_sales LEFT JOIN tastes USING (customer_id) GROUP BY ALL"""

CUSTOMER_RFM = f"""{SHARED_CTES},
figures AS (
    SELECT customer_id, ((SELECT max(sale_date) FROM customer_sales) - max(sale_date))::INT AS recency_days,
           count(*) AS frequency, {_REVENUE} AS monetary
    FROM customer_sales GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM figures"""

COHORT_RETENTION = f"""{SHARED_CTES},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, min({_MONTH}) AS cohort_month FROM customer_sales GROUP BY customer_id)
)
SELECT cohort_month, date_diff('month', cohort_month, {_MONTH})::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, {_REVENUE} AS revenue,
       active_customers / cohort_size AS retention
FROM customer_sales JOIN cohorts USING (customer_id) GROUP BY cohort_month, months_since, cohort_size"""

NEW_VS_RETURNING = f"""{SHARED_CTES},
typed AS (
    SELECT {_MONTH} AS sale_month, amount, count(*) OVER (PARTITION BY {_MONTH}) AS month_sales,
           CASE WHEN customer_id IS NULL THEN 'anonymous'
                WHEN customer_id IN (SELECT customer_id FROM known_customers) THEN 'returning'
                WHEN row_number() OVER (PARTITION BY customer_id ORDER BY sale_date, arrival_no) = 1 THEN 'new'
                ELSE 'returning' END AS customer_type
    FROM sales
)
SELECT sale_month, customer_type, count(*) AS transactions, {_REVENUE} AS revenue, count(*) / max(month_sales) AS share
FROM typed GROUP BY ALL"""

REPEAT_PURCHASE_GAPS = f"""{SHARED_CTES}
SELECT id AS transaction_id, customer_id, sale_date, row_number() OVER in_time AS purchase_no,
       (sale_date - lag(sale_date) OVER in_time)::INT AS days_since_previous, amount::DECIMAL(20, 2) AS amount,
       (sum(amount) OVER in_time)::DECIMAL(20, 2) AS running_revenue
FROM customer_sales WINDOW in_time AS (PARTITION BY customer_id ORDER BY sale_date, arrival_no)"""

SALES_CUSTOMER_ASOF = f"""{SHARED_CTES},
records AS (
    SELECT DISTINCT ON (customer_id, batch_date) * FROM journal ORDER BY customer_id, batch_date, arrival_no DESC
)
SELECT sale.id AS transaction_id, sale.customer_id, sale.sale_date,
       known.batch_date AS known_on, known.customer.address AS known_address,
       if(known_on IS NULL, NULL, sale.customer.address IS DISTINCT FROM known_address) AS address_changed,
       if(known_on IS NULL, NULL, sale.customer.card_number IS DISTINCT FROM known.customer.card_number) AS card_changed
FROM customer_sales sale
ASOF LEFT JOIN records known ON known.customer_id = sale.customer_id AND sale.sale_date > known.batch_date"""

_REFRESHED = {
    "daily_store_revenue": DAILY_STORE_REVENUE,
    "revenue_rollup": REVENUE_ROLLUP,
    "store_revenue_trend": STORE_REVENUE_TREND,
    "top_products_by_month": TOP_PRODUCTS_BY_MONTH,
    "brand_color_revenue": BRAND_COLOR_REVENUE,
    "customer_value": CUSTOMER_VALUE,
    "cohort_retention": COHORT_RETENTION,
}

REFRESH_MARTS = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, count(*) AS row_count FROM ({statement})"
    for name, statement in _REFRESHED.items()
)
