"""Reference implementations of the data quality checks in DuckDB SQL."""

from tillhouse.models.duckdb_sql import (
    SHARED_CTES,
    cleaned_customer,
    digits_only,
    month_start,
)

_NUMBER = digits_only("split_part(customer.phone, 'x', 1)")


def _field_profile_sql(field: str, value: str, table: str, is_text: bool) -> str:
    return f"""
    SELECT '{field}' AS field, count(*) AS value_count, count(*) - count(value) AS null_count,
           count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
           coalesce(max(frequency), 0) AS top_count, {"max(length(value))" if is_text else "NULL"}::INT AS max_length
    FROM (SELECT {value}::VARCHAR AS value, count(value) OVER (PARTITION BY value) AS frequency FROM {table})"""


def _matching_names_sql(**conditions: str) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"[name FOR name IN [{case_exprs}] IF name IS NOT NULL]"


_BROKEN_RULES = _matching_names_sql(
    missing_id="coalesce(id, '') = ''",
    bad_date="sale_date IS NULL",
    future_date="sale_date > batch_date",
    no_items="coalesce(len(items), 0) = 0",
    missing_customer="customer_id IS NULL",
    store_code="len(items) > 0 AND store_id::VARCHAR IS DISTINCT FROM ('1200' || len(items))",
    missing_product="list_bool_or([coalesce(item.product_id, '') = '' FOR item IN items])",
    bad_price="list_bool_or([coalesce(item.price, 0) <= 0 FOR item IN items])",
)

TRANSACTION_VALIDATION = f"""{SHARED_CTES}
SELECT DISTINCT arrival_no, unnest({_BROKEN_RULES}) AS rule, id AS transaction_id, batch_date FROM journal"""

_TEXT_FIELDS = (
    "id",
    "date",
    *(
        f"customer.{name}"
        for name in ("name", "email", "address", "phone", "card_number")
    ),
)

STAGING_PROFILE = SHARED_CTES + " UNION ALL ".join(
    [
        *(
            _field_profile_sql(field, field, "journal", is_text=True)
            for field in _TEXT_FIELDS
        ),
        *(
            _field_profile_sql(field, field, "journal", is_text=False)
            for field in ("store_id", "customer.id")
        ),
        _field_profile_sql(
            "items.product_id", "product_id", "journal_lines", is_text=True
        ),
        _field_profile_sql("items.price", "price", "journal_lines", is_text=False),
    ]
)

BATCH_RECONCILIATION = f"""{SHARED_CTES},
classed AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY arrival_no) > 1 THEN 'replay'
                   WHEN id IS NULL THEN 'no id'
                   WHEN arrival_no < max(arrival_no) OVER (PARTITION BY id) THEN 'superseded' END AS fate
    FROM journal
)
SELECT batch_date, count(*) AS delivered, count(*) FILTER (fate = 'replay') AS replays,
       count(*) FILTER (fate = 'no id') AS without_id, count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate IS NULL) AS standing, coalesce(sum(len(items)), 0)::BIGINT AS appended_lines,
       sum(amount)::DECIMAL(20, 2) AS appended_revenue,
       sum(if(fate IS NULL, amount, 0))::DECIMAL(20, 2) AS standing_revenue
FROM classed GROUP BY batch_date"""

DUPLICATE_DELIVERIES = f"""{SHARED_CTES}
SELECT id AS transaction_id, count(*) AS row_count, count(DISTINCT arrival_no) AS deliveries,
       count(DISTINCT (date, store_id, items, customer)) AS versions,
       CASE WHEN versions > 1 THEN 'corrected' WHEN deliveries > 1 THEN 'resent' ELSE 'replayed' END AS kind,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch,
       (sum(amount) - first(amount ORDER BY arrival_no DESC))::DECIMAL(20, 2) AS excess_revenue
FROM journal WHERE id IS NOT NULL GROUP BY id HAVING row_count > 1"""

LATE_ARRIVAL_PROFILE = f"""{SHARED_CTES},
first_arrivals AS (
    SELECT DISTINCT ON (id) sale_date, batch_date - sale_date AS delay FROM journal WHERE id IS NOT NULL
    ORDER BY id, arrival_no
)
SELECT {month_start("sale_date")} AS sale_month, count(*) AS transactions, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay = 0) AS same_day, count(*) FILTER (delay BETWEEN 1 AND 7) AS within_week,
       count(*) FILTER (delay > 7) AS later, list(delay ORDER BY delay)[(95 * count(*) + 99) // 100]::INT AS p95_delay,
       max(delay)::INT AS max_delay
FROM first_arrivals WHERE sale_date IS NOT NULL GROUP BY sale_month"""

FEED_FRESHNESS = f"""{SHARED_CTES},
batches AS (
    SELECT batch_date, count(*) AS size, max(sale_date) FILTER (sale_date <= batch_date) AS newest_sale
    FROM journal GROUP BY batch_date
),
days AS (SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS today FROM batches),
expected AS (
    SELECT today, median(size) AS usual
    FROM days LEFT JOIN batches ON today - batch_date IN (7, 14, 21, 28, 35, 42, 49, 56) GROUP BY today
)
SELECT today AS batch_date, coalesce(size, 0) AS delivered, newest_sale, usual,
       CASE WHEN size IS NULL THEN 'missing' WHEN size < usual / 2 THEN 'low' WHEN size > usual * 2 THEN 'high'
            ELSE 'normal' END AS status
FROM expected LEFT JOIN batches ON batch_date = today"""


def _check_sql(model: str, rule: str, condition: str, key: str = "true") -> str:
    return f"""
    SELECT '{model}' AS model, '{rule}' AS rule, count(*) AS checked_rows,
           count(*) FILTER (passes IS NOT TRUE) AS failing_rows
    FROM (SELECT {condition} AS passes FROM {model} own WHERE {key} IS NOT NULL)"""


def _unique_check_sql(model: str, rule: str, key: str, table: str) -> str:
    return _check_sql(
        model,
        rule,
        f"(SELECT count(*) FROM {table} other WHERE other.{key} = own.{key}) = 1",
        key,
    )


_STAR_CHECKS = (
    _check_sql("transactions_fact", "line_key_present", "line_key IS NOT NULL"),
    _unique_check_sql(
        "transactions_fact", "line_key_unique", "line_key", "transactions_fact"
    ),
    _check_sql("transactions_fact", "date_real", "sale_date IS NOT NULL"),
    _unique_check_sql(
        "transactions_fact", "one_customer", "customer_id", "customers_dim"
    ),
    _unique_check_sql("transactions_fact", "one_product", "product_id", "product_dim"),
    _check_sql("customers_dim", "id_present", "customer_id IS NOT NULL"),
    _unique_check_sql("customers_dim", "id_unique", "customer_id", "customers_dim"),
    _check_sql("customers_dim", "phone_well_formed", "length(phone) = 12"),
    _check_sql("product_dim", "price_positive", "list_price > 0"),
)

STAR_SCHEMA_CHECKS = f"""{SHARED_CTES},
transactions_fact AS (
    SELECT *, id || '-' || row_number() OVER (PARTITION BY batch_date, id) AS line_key FROM journal_lines
),
customers_dim AS (
    SELECT DISTINCT batch_date, {cleaned_customer("if(id IS NULL, NULL, customer.phone)")} FROM staged_transactions
    UNION ALL BY NAME FROM known_customers
),
product_dim AS (FROM listings WHERE product_id <> '')
{" UNION ALL ".join(_STAR_CHECKS)}"""

UNKNOWN_PRODUCTS = f"""{SHARED_CTES}
SELECT product_id, count(*) AS line_count, count(DISTINCT id) AS transactions,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue, min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM standing_lines ANTI JOIN product_catalog USING (product_id) GROUP BY product_id"""

PRICE_AUDIT = f"""{SHARED_CTES}
SELECT id AS transaction_id, position::INT AS position, product_id, sale_date, price AS item_price,
       round(list_price::DECIMAL(20, 2) * rate, 2)::DECIMAL(10, 2) AS expected_price,
       (price - expected_price)::DECIMAL(12, 2) AS difference
FROM standing_lines JOIN listings USING (product_id) JOIN rates ON rate_date = sale_date
WHERE abs(difference) > 0.01"""

RATE_GAP_FILL = f"""{SHARED_CTES},
days AS (
    SELECT unnest(generate_series(min(rate_date), max(rate_date), INTERVAL 1 DAY))::DATE AS sale_date FROM dated_baskets
)
SELECT sale_date, rate, rate_date AS source_date, (sale_date - rate_date)::INT AS age_days,
       (SELECT count(*) FROM dated_baskets basket WHERE basket.rate_date = sale_date) AS baskets
FROM days ASOF LEFT JOIN rates ON sale_date >= rate_date"""

_DETAILS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "extension",
    "address",
    "card_number",
)

DIMENSION_CONFLICTS = f"""
SELECT customer_id, count(*) AS row_count, count(DISTINCT known_customers) AS versions,
       {_matching_names_sql(**{column: f"count(DISTINCT [{column}]) > 1" for column in _DETAILS})} AS differing
FROM known_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING row_count > 1"""

_ISSUES = _matching_names_sql(
    name_missing="pieces IS NULL",
    name_gap="pieces[1] = '' OR pieces[2] = '' OR len(pieces) < 2",
    name_cut="list_bool_or([piece <> '' FOR piece IN pieces[3:]])",
    phone_missing="number IS NULL",
    phone_short="length(number) < 10",
    phone_long="length(number) > 10 AND NOT (length(number) = 11 AND number LIKE '1%')",
    extension_lost="length(rest) = 1",
    extension_text="length(rest) > 1 AND NOT regexp_full_match(rest, '[0-9]+')",
)

CONTACT_QUALITY = f"""{SHARED_CTES},
parts AS (
    SELECT *, string_split(customer.name, ' ') AS pieces, {_NUMBER} AS number,
           regexp_extract(customer.phone, '(?s)x(.*)', 1) AS rest
    FROM newest_customers
)
SELECT customer_id, issue, if(issue LIKE 'name%', customer.name, customer.phone) AS value
FROM (SELECT *, unnest({_ISSUES}) AS issue FROM parts)"""

# DuckDB computes edit distance on bytes, so each pair of names is first re-encoded with one ASCII character per letter.
SIMILAR_CUSTOMERS = f"""{SHARED_CTES},
residents AS (
    SELECT customer_id, customer.name AS name, string_split(lower(name), '') AS letters,
           regexp_extract(customer.address, '^[0-9]+') AS house,
           upper(replace(regexp_extract(customer.address, '[A-Za-z][0-9][A-Za-z] ?[0-9][A-Za-z][0-9] *$'), ' ', ''))
               AS code
    FROM newest_customers WHERE house <> '' AND code <> '' AND name <> ''
),
neighbours AS (
    SELECT a, b, list_distinct(a.letters || b.letters) AS alphabet
    FROM residents a JOIN residents b USING (house, code) WHERE a.customer_id < b.customer_id
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.name AS name_a, b.name AS name_b,
       levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a.letters], ''),
                   array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b.letters], ''))::INT AS distance
FROM neighbours WHERE distance <= 2"""

_CLUSTERS = f"""{SHARED_CTES},
numbers AS (
    SELECT customer_id, 'card ' || replace(customer.card_number, ' ', '') AS number
    FROM journal WHERE regexp_full_match(number, 'card [0-9]{{12,}}')
    UNION SELECT customer_id, 'phone ' || right({_NUMBER}, 10) FROM journal WHERE length({_NUMBER}) >= 10
),
links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM numbers a JOIN numbers b USING (number)
    WHERE here <> there
),
reached AS (
    SELECT customer_id, customer_id AS here FROM newest_customers
    UNION SELECT customer_id, there FROM reached JOIN links USING (here)
),
clusters AS (SELECT customer_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id)"""

CUSTOMER_IDENTITY_CLUSTERS = f"{_CLUSTERS} SELECT * FROM clusters"

_NEWEST_DETAILS = ", ".join(
    f"'{name}': arg_max(customer.{name}, arrival_no) FILTER (customer.{name} <> '')"
    for name in ("name", "email", "address", "phone", "card_number")
)

MERGED_CUSTOMERS_DIM = f"""{_CLUSTERS}
SELECT {cleaned_customer()}, customer_ids
FROM (SELECT {{'id': cluster_id, {_NEWEST_DETAILS}}} AS customer, max(cluster_size) AS customer_ids
      FROM journal JOIN clusters USING (customer_id) GROUP BY cluster_id)"""
