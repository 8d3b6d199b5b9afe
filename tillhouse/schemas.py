"""Schema definitions for the transaction document and the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TEXT = StringType()
PRICE = DecimalType(10, 2)
MONEY = DecimalType(20, 2)
RATE = DecimalType(16, 12)

ITEM = _struct(product_id=TEXT, price=PRICE)
CUSTOMER = _struct(
    id=LongType(), name=TEXT, email=TEXT, address=TEXT, phone=TEXT, card_number=TEXT
)
CUSTOMER_ATTRIBUTES = tuple(name for name in CUSTOMER.names if name != "id")
DOCUMENT = _struct(
    id=TEXT, date=TEXT, store_id=LongType(), items=ArrayType(ITEM), customer=CUSTOMER
)

INPUT_SCHEMAS = {
    "staged_transactions": StructType(
        _struct(arrival_no=LongType(), batch_date=DateType()).fields + DOCUMENT.fields
    ),
    "landed_lines": _struct(file_name=TEXT, line_no=LongType(), line=BinaryType()),
    "landed_arrays": _struct(file_name=TEXT, content=TEXT),
    "open_baskets": _struct(
        basket_no=LongType(),
        id=TEXT,
        date=TEXT,
        product_ids=ArrayType(TEXT),
        name=TEXT,
        address=TEXT,
        phone=TEXT,
        card_number=TEXT,
    ),
    "known_customers": _struct(
        customer_id=LongType(),
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
        extension=TEXT,
        address=TEXT,
        card_number=TEXT,
    ),
    "product_catalog": _struct(
        row_no=LongType(),
        product_id=TEXT,
        product_name=TEXT,
        brand=TEXT,
        category=TEXT,
        price_inr=TEXT,
        description=TEXT,
        primary_color=TEXT,
    ),
    "catalog_csv_lines": _struct(file_name=TEXT, line_no=LongType(), line=TEXT),
    "rate_documents": _struct(rate_date=DateType(), status=IntegerType(), body=TEXT),
    "erasure_requests": _struct(
        request_no=LongType(), customer_id=LongType(), requested_on=DateType()
    ),
}
