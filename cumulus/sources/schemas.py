"""Declared schemas of the inputs and of the chart hand-off records."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The case feed as stored in tables: one row per delivered report.
CASE_FEED_SCHEMA = StructType(
    [
        StructField("province", StringType()),
        StructField("country", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("date", StringType()),
        StructField("confirmed", LongType()),
        StructField("deaths", LongType()),
        StructField("recovered", LongType()),
        StructField("who_region", StringType()),
        StructField("batch_id", LongType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# The six feed columns the reports use.
CASE_COLUMNS = ["province", "country", "date", "confirmed", "deaths", "recovered"]

# Headers of the daily CSV files, mapped to column names.
CASE_CSV_HEADERS = {
    "Province/State": "province",
    "Country/Region": "country",
    "Date": "date",
    "Confirmed": "confirmed",
    "Deaths": "deaths",
    "Recovered": "recovered",
}

# All headers that daily files have used, mapped to column names.
CASE_FILE_HEADERS = CASE_CSV_HEADERS | {
    "Province_State": "province",
    "Country_Region": "country",
    "Lat": "lat",
    "Latitude": "lat",
    "Long": "lon",
    "Long_": "lon",
    "Longitude": "lon",
    "WHO Region": "who_region",
    "batch_id": "batch_id",
    "loaded_at": "loaded_at",
}

# The manifest of delivered files.
FEED_BATCHES_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("file_name", StringType()),
        StructField("publisher", StringType()),
        StructField("received_at", TimestampType()),
        StructField("declared_rows", LongType()),
    ]
)

# The country population lookup, all eleven columns.
POPULATION_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("population", LongType()),
        StructField("yearly_change", StringType()),
        StructField("net_change", LongType()),
        StructField("density", LongType()),
        StructField("land_area", LongType()),
        StructField("migrants", LongType()),
        StructField("fert_rate", StringType()),
        StructField("med_age", StringType()),
        StructField("urban_pop", StringType()),
        StructField("world_share", StringType()),
    ]
)

# JSON records handed to the status area chart.
STATUS_RECORD_SCHEMA = StructType(
    [
        StructField("Date", DateType()),
        StructField("Case", StringType()),
        StructField("Count", LongType()),
    ]
)

# JSON records handed to the daily bar charts.
DAILY_TOTALS_RECORD_SCHEMA = StructType(
    [
        StructField("Date", DateType()),
        StructField("Confirmed", LongType()),
        StructField("Deaths", LongType()),
    ]
)
