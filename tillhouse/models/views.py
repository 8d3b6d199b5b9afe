"""SQL definitions of the models, for non-materialized catalog views over the staging table."""

from collections.abc import Callable

from tillhouse.functions import contact_sql
from tillhouse.models.customers import PHONE_BY_ID, cleaned_customer_sql
from tillhouse.models.layout import RunLayout
from tillhouse.models.transactions import LINE_COLUMNS, LINE_SQL

# Consecutive values of the first order column per slice; the fact view numbers each slice in one task.
_POSITIONS_PER_SLICE = 65_536


def phone_views(staging: str) -> dict[str, str]:
    """Return the SQL of the dimension's four phone helper views, keyed by name. Each has one row per staged row."""

    def build_view_sql(transform: Callable[[str], str], alias: str) -> str:
        return f"SELECT id AS transaction_id, {transform('customer.phone')} AS {alias} FROM {staging}"

    return {
        "extensions": build_view_sql(contact_sql.phone_extension, "extension"),
        "format_phone_with_extension": build_view_sql(
            contact_sql.phone_with_extension, "phone"
        ),
        "format_phone_without_extension": build_view_sql(
            contact_sql.phone_without_extension, "phone"
        ),
        "format_phone": build_view_sql(contact_sql.format_phone, "phone"),
    }


def customers_dim_view(staging: str, layout: RunLayout) -> str:
    return f"SELECT DISTINCT {_select_list(*layout.run, *cleaned_customer_sql(PHONE_BY_ID))} FROM {staging}"


def flattened_items_view(staging: str, layout: RunLayout) -> str:
    return f"SELECT {_select_list(*layout.columns, *LINE_SQL)} FROM {staging} LATERAL VIEW posexplode(items) AS item_id, item"


def transactions_fact_view(staging: str, layout: RunLayout, partitions: int) -> str:
    """Return the fact view's SQL. A view cannot detect hot keys up front, so it numbers every transaction in slices.

    Exact duplicate lines are collapsed into a count per input split, numbered as one row, and exploded again after
    being repartitioned across `partitions` tasks.
    """
    txn_keys = _select_list(*layout.run, "id_key")
    slice_keys = _select_list(txn_keys, "item_id", "slice")
    return f"""
        WITH lines AS (
            SELECT *, coalesce('=' || transaction_id, '') AS id_key, {layout.order[0]} DIV {_POSITIONS_PER_SLICE} AS slice
            FROM ({flattened_items_view(staging, layout)})
        ),
        counted AS (
            SELECT *, count(*) AS copies FROM (SELECT *, spark_partition_id() AS split FROM lines) GROUP BY ALL
        ),
        numbered AS (
            SELECT *, sum(copies) OVER (
                PARTITION BY {slice_keys} ORDER BY {_select_list(*layout.order, "split", *LINE_COLUMNS)} ROWS UNBOUNDED PRECEDING
            ) - copies AS slice_lines_before
            FROM counted
        ),
        slices AS (
            SELECT {slice_keys},
                   sum(count(*)) OVER (PARTITION BY {txn_keys} ORDER BY item_id, slice) - count(*) AS lines_before,
                   sum(sum(item_price)) OVER (PARTITION BY {txn_keys}) AS total
            FROM lines
            GROUP BY {slice_keys}
        ),
        spread AS (
            SELECT /*+ REPARTITION({partitions}) */ *, lines_before + slice_lines_before AS first_line
            FROM numbered JOIN slices USING ({slice_keys})
        )
        SELECT {_select_list(*layout.run, "transaction_id || '-' || (first_line + copy_no) AS transaction_item_id")},
               {_select_list(*LINE_COLUMNS)},
               CAST(total AS DECIMAL(20, 2)) AS total_price
        FROM spread LATERAL VIEW explode(sequence(1, copies)) AS copy_no
    """


def _select_list(*expressions: str) -> str:
    return ", ".join(expressions)
