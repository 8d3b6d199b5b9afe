"""Denormalized analytics table: one row per line item, with current product and customer attributes."""

from dataclasses import dataclass
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, struct, trunc, when

from tillhouse.functions import contact_sql
from tillhouse.models.products import product_dim
from tillhouse.models.sales import sold_items, latest_sales
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.skew import fits_broadcast, lookup_join
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import Table

_SALE = (
    "transaction_id",
    "position",
    "sale_date",
    "store_id",
    "customer_id",
    "product_id",
    "item_price",
)
_PRODUCT = ("product_name", "brand", "category")
_CUSTOMER = ("first_name", "last_name", "email", "address")
WIDE_COLUMNS = (*_SALE, *_PRODUCT, *_CUSTOMER)
# Each task sorts its wide rows by month before writing; this many rows fit in task memory.
_LINES_PER_TASK = 500_000


@dataclass(frozen=True)
class WideTable:
    """Line items partitioned by batch month, plus the latest delivery per transaction and record per customer."""

    lines: Table
    deliveries: Table
    customers: Table

    def read(self) -> DataFrame:
        return self.lines.read().select(*WIDE_COLUMNS)

    def load(self, staged: DataFrame, catalog: DataFrame) -> None:
        """Upsert staged rows, keeping the highest `arrival_no`, so loads are idempotent and order-independent.

        Only month partitions with new or corrected transactions, or with stale attributes, are rewritten.
        Deliveries are committed last, so an interrupted load can be completed by rerunning it.
        """
        with scratch_scope():
            products = materialize(product_dim(catalog).select("product_id", *_PRODUCT))
            self._update_customers(staged)
            changes = self._newer_sales(staged)
            changed_months = _collect_months(
                changes.select(explode(array("batch_month", "stored_month")))
            )
            months = changed_months | self._outdated_months(
                staged, products, changed_months
            )
            if months or not self.lines.exists():
                corrections = changes.filter("is_correction")
                # A load interrupted between the two table writes can leave lines with no recorded delivery.
                is_in_sync = self.lines.version.number == self.deliveries.version.number
                new_lines = (
                    sold_items(changes)
                    .withColumnRenamed("price", "item_price")
                    .select(*_SALE, "batch_month")
                )
                lines = _merge_changed_rows(
                    self.lines,
                    months,
                    new_lines,
                    corrections if is_in_sync else changes,
                )
                lines = _enrich_lines(
                    lines,
                    {"product_id": products, "customer_id": self._customer_details()},
                )
                _rewrite_partitions(self.lines, months, lines)
                new_deliveries = changes.select(
                    "transaction_id", "arrival_no", "batch_month"
                )
                merged_deliveries = _merge_changed_rows(
                    self.deliveries, changed_months, new_deliveries, corrections
                )
                _rewrite_partitions(self.deliveries, changed_months, merged_deliveries)

    def _customer_details(self) -> DataFrame:
        return self.customers.read().drop("arrival_no")

    def _update_customers(self, staged: DataFrame) -> None:
        incoming = staged.filter(col("customer.id").isNotNull()).selectExpr(
            "customer.id AS customer_id",
            "arrival_no",
            f"{contact_sql.first_name('customer.name')} AS first_name",
            f"{contact_sql.last_name('customer.name')} AS last_name",
            "customer.email",
            "customer.address",
        )
        latest = latest_per_key(
            incoming.select("customer_id", "arrival_no"), ["customer_id"], "arrival_no"
        )
        existing = self.customers.read_or_empty(incoming.schema)
        is_up_to_date = (latest.customer_id == existing.customer_id) & (
            latest.arrival_no <= existing.arrival_no
        )
        if (
            not self.customers.exists()
            or not latest.join(existing, is_up_to_date, "left_anti").isEmpty()
        ):
            self.customers.replace(
                latest_per_key(
                    existing.unionByName(incoming), ["customer_id"], "arrival_no"
                )
            )

    def _newer_sales(self, staged: DataFrame) -> DataFrame:
        sales = latest_sales(staged).withColumn(
            "batch_month", trunc("batch_date", "month")
        )
        keys = ["transaction_id", "arrival_no", "batch_month"]
        existing = self.deliveries.read_or_empty(sales.select(*keys).schema).toDF(
            "transaction_id", "stored_no", "month"
        )
        existing = _prefilter_by_keys(
            existing, staged.selectExpr("id AS transaction_id")
        )
        is_new = col("stored_no").isNull()
        changes = sales.join(existing, "transaction_id", "left").filter(
            is_new | (col("arrival_no") > col("stored_no"))
        )
        stored_month = (
            when(is_new, col("batch_month"))
            .otherwise(col("month"))
            .alias("stored_month")
        )
        change_columns = stored_month, (~is_new).alias("is_correction")
        return materialize(
            changes.select(
                *keys, *change_columns, "sale_date", "store_id", "customer_id", "items"
            )
        )

    def _outdated_months(
        self, staged: DataFrame, products: DataFrame, known: set[date]
    ) -> set[date]:
        """Return the months not in `known` that have stale attributes for any product or staged customer."""
        if not self.lines.exists():
            return set()
        lines = self.lines.read().filter(~col("batch_month").isin(known))
        customers = _prefilter_by_keys(
            self._customer_details(), staged.selectExpr("customer.id AS customer_id")
        )
        # A transaction's lines are written together with the same customer attributes, so check only the first.
        stale_customer_months = _find_stale_months(
            lines.filter("position = 1"), customers, "customer_id"
        )
        stale_product_months = _find_stale_months(
            lines.select("product_id", *_PRODUCT, "batch_month").distinct(),
            products,
            "product_id",
        )
        return _collect_months(stale_customer_months.union(stale_product_months))


def _collect_months(df: DataFrame) -> set[date]:
    """Collect the distinct values of a month column. Cardinality is low, so this is safe on the driver."""
    return {row[0] for row in df.distinct().collect()}


def _prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys` if they can be broadcast; otherwise return it unfiltered to avoid a shuffle."""
    return (
        lookup_join(df, keys, keys.columns, "left_semi", is_small=True)
        if fits_broadcast(keys)
        else df
    )


def _find_stale_months(lines: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the batch month of each line whose attributes differ from its matching `dimension` row."""
    attributes = struct(*dimension.drop(key).columns)
    existing = lines.select(key, "batch_month", attributes.alias("shown"))
    joined = lookup_join(
        existing, dimension.select(key, attributes.alias("current")), [key], "inner"
    )
    return joined.filter(col("shown") != col("current")).select("batch_month")


def _merge_changed_rows(
    table: Table, months: set[date], new_rows: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the table's rows for `months`, with the rows of changed transactions replaced by `new_rows`."""
    if not table.exists():
        return new_rows
    existing = table.read(months).select(*new_rows.columns)
    changed_ids = changes.select("transaction_id")
    if not fits_broadcast(changed_ids):
        # Large loads are mostly inserts. An id-only semi-join usually leaves few enough ids to avoid shuffling existing rows.
        changed_ids = materialize(
            lookup_join(
                changed_ids,
                existing.select("transaction_id"),
                ["transaction_id"],
                "left_semi",
            )
        )
    return lookup_join(
        existing, changed_ids, ["transaction_id"], "left_anti"
    ).unionByName(new_rows)


def _enrich_lines(lines: DataFrame, details: dict[str, DataFrame]) -> DataFrame:
    """Join each dimension in `details` on its key. Broadcast joins run last, so rows are shuffled while still narrow.

    A shuffle join yields evenly sized partitions and clusters rows by join key, which compresses well. Rows are
    therefore rebalanced by month only when no shuffle join is needed.
    """
    broadcast_keys = [key for key, table in details.items() if fits_broadcast(table)]
    shuffle_keys = [key for key in details if key not in broadcast_keys]
    if shuffle_keys:
        num_tasks = max(
            lines.sparkSession.sparkContext.defaultParallelism,
            ceil(lines.count() / _LINES_PER_TASK),
        )
        for key in shuffle_keys:
            lines = lookup_join(
                lines, details[key], [key], is_small=False, tasks=num_tasks
            )
    else:
        lines = lines.hint("rebalance", "batch_month")
    for key in broadcast_keys:
        lines = lookup_join(lines, details[key], [key], is_small=True)
    return lines.select(*WIDE_COLUMNS, "batch_month")


def _rewrite_partitions(table: Table, months: set[date], df: DataFrame) -> None:
    table.rewrite(months, df, partition_by="batch_month")
