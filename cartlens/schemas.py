"""Explicit schemas for the shop's tables. Readers never use schema inference."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VIEW = "view"
CART = "cart"
PURCHASE = "purchase"
EVENT_TYPES = (VIEW, CART, PURCHASE)


def _layout(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw event log from the source system: nine unvalidated string columns.
RAW_EVENTS_SCHEMA = _layout(
    event_time=StringType(),
    event_type=StringType(),
    product_id=StringType(),
    category_id=StringType(),
    category_code=StringType(),
    brand=StringType(),
    price=StringType(),
    user_id=StringType(),
    user_session=StringType(),
)
RAW_COLUMNS = tuple(RAW_EVENTS_SCHEMA.names)

# Prepared events, used by all downstream stages. ``day`` is the day of the week, 1 = Sunday.
PREPARED_EVENTS_SCHEMA = _layout(
    event_type=StringType(),
    product_id=StringType(),
    brand=StringType(),
    price=DoubleType(),
    user_id=StringType(),
    user_session=StringType(),
    product_name=StringType(),
    category=StringType(),
    hour=IntegerType(),
    day=IntegerType(),
    month=IntegerType(),
    year=IntegerType(),
)
PREPARED_COLUMNS = tuple(PREPARED_EVENTS_SCHEMA.names)

# Incoming CSV feed files, one unparsed line per row.
FEED_LINES_SCHEMA = _layout(
    file_name=StringType(),
    line_no=LongType(),
    received_at=TimestampType(),
    line_text=StringType(),
)

# Logged predictions from price models.
PRICE_SCORES_SCHEMA = _layout(
    score_id=LongType(),
    model_name=StringType(),
    scored_at=TimestampType(),
    category=StringType(),
    label=DoubleType(),
    prediction=DoubleType(),
)

# Logged predictions from purchase classifiers (1 = purchase, 0 = cart).
PURCHASE_SCORES_SCHEMA = _layout(
    score_id=LongType(),
    model_name=StringType(),
    scored_at=TimestampType(),
    category=StringType(),
    label=IntegerType(),
    prediction=IntegerType(),
    probability=DoubleType(),
)
