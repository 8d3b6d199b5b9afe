"""Shared SQL fragments for the `duckdb_sql` modules, which hold a plain SQL reference implementation of each job.

The queries run in DuckDB over the input tables. They are not designed to scale and share no code with the
Spark jobs, so they document each job's expected output, and the tests compare the two.
"""


def parse_date(expr: str) -> str:
    is_valid_format = f"regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_valid_format} THEN try_strptime({expr}, '%Y%m%d')::DATE END"


def month_start(date_expr: str) -> str:
    return f"date_trunc('month', {date_expr})::DATE"


def digits_only(expr: str) -> str:
    return f"regexp_replace({expr}, '[^0-9]', '', 'g')"


def format_phone(phone: str) -> str:
    digit_groups = ((9, 3), (6, 3), (3, 4))
    digits = digits_only(phone)
    return " || '-' || ".join(
        f"substr({digits}, greatest(length({digits}) - {offset}, 1), {n})"
        for offset, n in digit_groups
    )


def phone_extension(phone: str) -> str:
    return f"nullif(regexp_extract({phone}, '(?s)^[^x]*x(.{{2,}})$', 1), '')"


def cleaned_customer(phone: str = "customer.phone") -> str:
    return f"""customer.id AS customer_id,
        split_part(customer.name, ' ', 1) AS first_name, split_part(customer.name, ' ', 2) AS last_name,
        customer.email AS email, {format_phone(f"split_part({phone}, 'x', 1)")} AS phone, {phone_extension(phone)} AS extension,
        customer.address AS address, customer.card_number AS card_number"""


AMOUNT = "coalesce(list_sum([item.price FOR item IN items]), 0)"
LIST_PRICE = r"""CASE WHEN regexp_full_match(price_inr, ' *[0-9]{1,8}(\.[0-9]{1,2})? *')
    THEN price_inr::DECIMAL(10, 2) END"""

# CTEs available to every query; DuckDB ignores the unused ones.
SHARED_CTES = f"""
WITH RECURSIVE journal AS (
    SELECT *, {parse_date("date")} AS sale_date, customer.id AS customer_id, {AMOUNT} AS amount FROM staged_transactions
),
standing AS (SELECT DISTINCT ON (id) * FROM journal WHERE id IS NOT NULL ORDER BY id, arrival_no DESC),
sales AS (SELECT * FROM standing WHERE sale_date IS NOT NULL),
customer_sales AS (SELECT * FROM sales WHERE customer_id IS NOT NULL),
journal_lines AS (SELECT *, generate_subscripts(items, 1) AS position, unnest(items, max_depth := 2) FROM journal),
standing_lines AS (SELECT *, generate_subscripts(items, 1) AS position, unnest(items, max_depth := 2) FROM standing),
newest_customers AS (
    SELECT DISTINCT ON (customer_id) * FROM journal WHERE customer_id IS NOT NULL ORDER BY customer_id, arrival_no DESC
),
listings AS (
    SELECT DISTINCT ON (product_id) *, {LIST_PRICE} AS list_price
    FROM product_catalog WHERE product_id IS NOT NULL ORDER BY product_id, row_no DESC
),
answers AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS answer FROM rate_documents
),
quotes AS (
    SELECT rate_date, key AS currency, value ->> '$' AS quote
    FROM answers, json_each(answer, '$.eur')
    WHERE json_type(answer, '$.eur') = 'OBJECT'
      AND isfinite(try_cast(quote AS DOUBLE)) AND try_cast(quote AS DOUBLE) > 0
),
scaled_quotes AS (SELECT *, (quote::DECIMAL(22, 14) * 100000000000000)::HUGEINT AS units FROM quotes),
rates AS (
    SELECT rate_date,
           (((cad.units * 10000000000000 // inr.units + 5) // 10)::DECIMAL(20, 0) * 0.000000000001)::DECIMAL(16, 12)
               AS rate
    FROM scaled_quotes cad JOIN scaled_quotes inr USING (rate_date)
    WHERE cad.currency = 'cad' AND inr.currency = 'inr'
),
dated_baskets AS (SELECT *, {parse_date("date")} AS rate_date FROM open_baskets),
basket_items AS (
    SELECT basket_no, position, product_id, rate_date, list_price, rate, row_no,
           try_cast(round(list_price::DECIMAL(20, 2) * rate, 2) AS DECIMAL(10, 2)) AS price
    FROM (SELECT *, generate_subscripts(product_ids, 1) AS position, unnest(product_ids) AS product_id
          FROM dated_baskets)
    LEFT JOIN rates USING (rate_date) LEFT JOIN listings USING (product_id)
),
priced_baskets AS (
    SELECT basket_no, list(price ORDER BY position) AS prices, ('1200' || count(*))::BIGINT AS store_id
    FROM basket_items GROUP BY basket_no HAVING count(price) = count(*)
)"""
