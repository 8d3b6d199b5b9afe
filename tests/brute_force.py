"""Pure Python reference implementations of logic that SQL can't express. They share no code with the library."""

import csv
import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

CUSTOMER = {
    "id": int,
    "name": str,
    "email": str,
    "address": str,
    "phone": str,
    "card_number": str,
}
ITEM = {"product_id": str, "price": Decimal}
DOCUMENT = {
    "id": str,
    "date": str,
    "store_id": int,
    "items": [ITEM],
    "customer": CUSTOMER,
}
CSV_HEADERS = (
    "ProductID",
    "ProductName",
    "Brand",
    "Category",
    "Price (INR)",
    "Description",
)


class JsonNumber(str):
    """A JSON number stored as its original text."""


class JsonObject(dict):
    """A JSON object that records its original key count, including duplicates."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.given = len(pairs)


class LoadError(Exception):
    """Raised when a line can't be loaded. The message is the error category."""


def parse_json_objects(line):
    """Parse a line into a list of JSON objects, raising LoadError on invalid syntax or shape."""

    def reject_constant(_):
        raise ValueError

    try:
        hooks = {
            "parse_int": JsonNumber,
            "parse_float": JsonNumber,
            "parse_constant": reject_constant,
            "object_pairs_hook": JsonObject,
        }
        value = json.loads(line.decode(errors="replace"), **hooks)
    except ValueError:
        raise LoadError("syntax") from None
    objects = value if isinstance(value, list) else [value]
    if not all(isinstance(obj, dict) for obj in objects):
        raise LoadError("shape")
    return objects


def lowercase_keys(obj):
    return {key.lower(): value for key, value in reversed(obj.items())}


def cast_value(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, dict) and isinstance(value, dict):
        return {
            name: cast_value(value.get(name), field_type)
            for name, field_type in data_type.items()
        }
    if isinstance(data_type, list) and isinstance(value, list):
        return [cast_value(element, data_type[0]) for element in value]
    if data_type is str and isinstance(value, str):
        return str(value)
    if isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
    ):
        number = Decimal(value)
        if data_type is int and -(2**63) <= number < 2**63 and number == int(number):
            return int(number)
        if data_type is Decimal and abs(number) < Decimal("99999999.995"):
            return number.quantize(Decimal("0.01"), ROUND_HALF_UP)
    raise LoadError("type")


def parse_line(line):
    """Return a line's load status and parsed documents."""
    if not line.strip(b" \t\r"):
        return "blank", []
    try:
        objects = parse_json_objects(line)
        if any(len(lowercase_keys(obj)) < obj.given for obj in objects):
            return "shape", []
        return "loaded", [cast_value(lowercase_keys(obj), DOCUMENT) for obj in objects]
    except LoadError as error:
        return str(error), []


def first_error_lines(lines):
    """Map each file with errors to the line number of its first error."""
    invalid_rows = (
        row for row in lines if parse_line(row["line"])[0] not in ("blank", "loaded")
    )
    return {
        row["file_name"]: row["line_no"]
        for row in sorted(invalid_rows, key=lambda row: -row["line_no"])
    }


def build_staged_rows(lines, skip_files=()):
    return [
        {
            "file_name": row["file_name"],
            "line_no": row["line_no"],
            "place": position,
            **document,
        }
        for row in lines
        if row["file_name"] not in skip_files
        for position, document in enumerate(parse_line(row["line"])[1], start=1)
    ]


def item_prices(row):
    return [
        item["price"]
        for item in row["items"] or []
        if item and item["price"] is not None
    ]


def customer_field(row, name):
    return (row["customer"] or {}).get(name)


def project_row(row, *columns):
    """Select columns from a staged row. Also supports the derived `customer_id`, `name`, `item_count` and `amount`."""
    derived = {
        "customer_id": customer_field(row, "id"),
        "name": customer_field(row, "name"),
        "item_count": None if row["items"] is None else len(row["items"]),
        "amount": sum(item_prices(row)),
    }
    return tuple((row | derived)[column] for column in columns)


def fact(rows):
    """Build fact table rows from staged rows, treating each file as a separate batch."""
    transactions = defaultdict(list)
    for row in rows:
        for position, item in enumerate(row["items"] or []):
            transactions[row["file_name"], row["id"]].append(
                (position, row["line_no"], row["place"], row, item or {})
            )
    for (file_name, txn_id), line_items in transactions.items():
        prices = [
            item["price"] for *_, item in line_items if item.get("price") is not None
        ]
        total = sum(prices) if prices else None
        for item_no, (*_, row, item) in enumerate(sorted(line_items), start=1):
            keys = (
                file_name,
                None if txn_id is None else f"{txn_id}-{item_no}",
                txn_id,
                customer_field(row, "id"),
            )
            yield *keys, row["store_id"], row["date"], item.get("product_id"), item.get(
                "price"
            ), total


def dimension(rows):
    """Build the customer dimension from staged rows, treating each file as a separate batch."""
    customers = set()
    for row in rows:
        customer_id, name, email, address, raw_phone, card = (
            customer_field(row, field) for field in CUSTOMER
        )
        first_name, last_name = (
            (None, None) if name is None else (name.split(" ") + [""])[:2]
        )
        phone = extension = None
        if raw_phone is not None and row["id"] is not None:
            number, _, raw_extension = raw_phone.partition("x")
            digits = re.sub("[^0-9]", "", number)
            phone = f"{digits[-10:][:3]}-{digits[-7:][:3]}-{digits[-4:]}"
            extension = raw_extension if len(raw_extension) > 1 else None
        customers.add(
            (
                row["file_name"],
                customer_id,
                first_name,
                last_name,
                email,
                phone,
                extension,
                address,
                card,
            )
        )
    return customers


def load_report(lines):
    errors = first_error_lines(lines)
    staged_rows = build_staged_rows(lines, errors)
    for name in {row["file_name"] for row in lines}:
        rows = [row for row in staged_rows if row["file_name"] == name]
        customer_ids = {customer_field(row, "id") for row in rows} - {None}
        totals = (
            sum(len(row["items"] or []) for row in rows),
            sum(sum(item_prices(row)) for row in rows),
        )
        yield name, "aborted" if name in errors else "loaded", errors.get(name), len(
            rows
        ), len(customer_ids), *totals


def parse_csv_records(lines):
    """Parse CSV lines into product records, ordered by file name and line number."""
    headers = {}
    for name, line_no, line in sorted(
        (row["file_name"], row["line_no"], row["line"]) for row in lines
    ):
        fields = next(csv.reader([line.removesuffix("\r")]))
        if name not in headers:
            headers[name] = fields
        elif fields:
            record = defaultdict(str, zip(headers[name], fields))
            yield name, line_no, *(record[header] for header in CSV_HEADERS), record[
                "PrimaryColor"
            ].strip('"') or "NA"


def parse_sale_date(row):
    try:
        return (
            datetime.strptime(row["date"], "%Y%m%d").date()
            if re.fullmatch("[0-9]{8}", row["date"] or "")
            else None
        )
    except ValueError:
        return None


def get_latest_transactions(rows):
    """Return the latest row for each non-null transaction ID."""
    sorted_rows = sorted(rows, key=lambda row: row["arrival_no"])
    return list(
        {row["id"]: row for row in sorted_rows if row["id"] is not None}.values()
    )


def product_ids(row):
    return [
        item["product_id"]
        for item in row["items"] or []
        if item and item["product_id"] is not None
    ]
