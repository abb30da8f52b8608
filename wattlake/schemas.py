"""Schemas and key columns for all tables. All dates and hours are in local wall-clock time."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
CURATED_PRICE = DecimalType(10, 5)

SERIES_KEY = ["series_id"]
DAY_KEY = ["series_id", "price_date"]
HOUR_KEY = ["series_id", "price_date", "price_hour"]
RANGE_REQUEST_KEY = ["series_id", "start_date", "end_date"]
DAY_REQUEST_KEY = ["indicator_code", "run_date"]

DAILY_MEASURES = ["avg_price", "max_price", "min_price", "peak_hour", "valley_hour"]


def schema_of(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRICE_SERIES = schema_of(
    series_id=TEXT,
    indicator_code=TEXT,
    geo_code=TEXT,
    series_name=TEXT,
    alert_threshold=DOUBLE,
)
HOUR_BANDS = schema_of(band_order=LONG, band=TEXT, start_hour=INT, end_hour=INT)

RANGE_RESPONSES = schema_of(
    request_id=LONG,
    series_id=TEXT,
    geo_code=TEXT,
    start_date=DATE,
    end_date=DATE,
    fetched_at=TIMESTAMP_NTZ,
    http_status=INT,
    body=TEXT,
)
DAY_RESPONSES = schema_of(
    request_id=LONG,
    indicator_code=TEXT,
    run_date=DATE,
    fetched_at=TIMESTAMP_NTZ,
    http_status=INT,
    body=TEXT,
)
PROCESSED_FILES = schema_of(file_id=LONG, series_id=TEXT, run_date=DATE, csv_text=TEXT)
PRICE_STAGING = schema_of(
    seq=LONG,
    series_id=TEXT,
    price_date=TEXT,
    price_hour=INT,
    price=DecimalType(16, 7),
    unit=TEXT,
)
PRICE_BATCHES = schema_of(
    batch_id=LONG,
    seq=INT,
    series_id=TEXT,
    price_date=DATE,
    price_hour=INT,
    price=DOUBLE,
    unit=TEXT,
    arrived_at=TIMESTAMP_NTZ,
)

PRICE_HISTORY = schema_of(
    series_id=TEXT, price_date=DATE, price_hour=INT, price=DOUBLE, unit=TEXT
)
HOURLY_PRICES = schema_of(
    series_id=TEXT,
    price_date=DATE,
    price_hour=INT,
    price=CURATED_PRICE,
    unit=TEXT,
    created_at=TIMESTAMP_NTZ,
)
DAILY_STATS = schema_of(
    series_id=TEXT,
    price_date=DATE,
    avg_price=CURATED_PRICE,
    max_price=CURATED_PRICE,
    min_price=CURATED_PRICE,
    peak_hour=INT,
    valley_hour=INT,
    created_at=TIMESTAMP_NTZ,
)
