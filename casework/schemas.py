"""Column names, order and types of every table the package reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

# The 28 columns of the raw report file, in published order, with their types.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("upa", "bigint"),
    ("event_date", "string"),
    ("employer", "string"),
    ("address1", "string"),
    ("address2", "string"),
    ("city", "string"),
    ("state", "string"),
    ("zip", "double"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("primary_naics", "string"),
    ("hospitalized", "double"),
    ("amputation", "double"),
    ("final_narrative", "string"),
    ("inspection", "double"),
    ("nature", "bigint"),
    ("nature_title", "string"),
    ("part_of_body", "bigint"),
    ("part_of_body_title", "string"),
    ("event", "bigint"),
    ("event_title", "string"),
    ("source", "bigint"),
    ("source_title", "string"),
    ("secondary_source", "double"),
    ("secondary_source_title", "string"),
    ("loss_of_eye", "double"),
    ("federal_state", "bigint"),
]
RAW_NAMES = [name for name, _ in RAW_COLUMNS]

_SPARK_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}

RAW_SCHEMA = StructType([StructField(n, _SPARK_TYPES[t], True) for n, t in RAW_COLUMNS])

# Delivery bookkeeping columns that precede the raw columns in a delivery feed.
DELIVERY_COLUMNS = ["delivery_id", "delivered_at", "line_number"]
DELIVERY_SCHEMA = StructType(
    [StructField("delivery_id", LongType(), True),
     StructField("delivered_at", TimestampNTZType(), True),
     StructField("line_number", LongType(), True)] + list(RAW_SCHEMA.fields))

LANDED_FILE_SCHEMA = StructType([
    StructField("path", StringType(), True),
    StructField("modificationTime", TimestampNTZType(), True),
    StructField("length", LongType(), True),
    StructField("content", BinaryType(), True),
])

# Raw column -> staging column. The three outcome counts are listed last
# because the lenient staging layer puts them last.
RAW_TO_STAGING: dict[str, str] = {
    "id": "incident_id",
    "event_date": "event_date",
    "employer": "employer",
    "city": "city",
    "state": "state",
    "zip": "zip_code",
    "latitude": "latitude",
    "longitude": "longitude",
    "primary_naics": "primary_naics",
    "final_narrative": "final_narrative",
    "nature": "nature_code",
    "nature_title": "nature_title",
    "part_of_body": "body_part_code",
    "part_of_body_title": "body_part_title",
    "event": "event_code",
    "event_title": "event_title",
    "source": "source_code",
    "source_title": "source_title",
    "secondary_source": "secondary_source_code",
    "secondary_source_title": "secondary_source_title",
    "federal_state": "federal_state_flag",
    "hospitalized": "hospitalized_count",
    "amputation": "amputation_count",
    "loss_of_eye": "loss_of_eye_count",
}

COUNT_COLUMNS = ["hospitalized_count", "amputation_count", "loss_of_eye_count"]
TITLE_COLUMNS = ["nature_title", "body_part_title", "event_title", "source_title", "secondary_source_title"]
CODE_COLUMNS = ["nature_code", "body_part_code", "event_code", "source_code", "secondary_source_code"]
CALENDAR_COLUMNS = ["event_year", "event_month", "event_day_of_week"]
KEY_COLUMNS = ["incident_id", "event_date"]
LABEL = "high_severity_outcome"

# Lenient staging: counts last.
STAGING_COLUMNS = list(RAW_TO_STAGING.values())

# Strict staging: counts after the industry code, narrative next, then codes and titles.
STAGING_STRICT_COLUMNS = [
    "incident_id", "event_date", "employer", "city", "state", "zip_code", "latitude", "longitude",
    "primary_naics", *COUNT_COLUMNS, "final_narrative",
    "nature_code", "nature_title", "body_part_code", "body_part_title", "event_code", "event_title",
    "source_code", "source_title", "secondary_source_code", "secondary_source_title", "federal_state_flag",
]

CASE_COLUMNS = [
    *KEY_COLUMNS, *CALENDAR_COLUMNS, "employer", "city", "state", "zip_code", "latitude", "longitude",
    "primary_naics", "naics_2_digit", "naics_3_digit", *COUNT_COLUMNS, LABEL, *TITLE_COLUMNS,
    "final_narrative",
]

FEATURE_COLUMNS = [
    *KEY_COLUMNS, *CALENDAR_COLUMNS, "state", "primary_naics", "naics_2_digit", "naics_3_digit",
    *TITLE_COLUMNS, LABEL,
]

FILLED_FEATURE_COLUMNS = [
    *KEY_COLUMNS, *CALENDAR_COLUMNS, "state", "naics_2_digit", "naics_3_digit", *TITLE_COLUMNS,
    "final_narrative", LABEL,
]

NUMERIC_PREDICTORS = ["event_month", "event_day_of_week"]
CATEGORICAL_PREDICTORS = ["state", "naics_2_digit", "naics_3_digit", *TITLE_COLUMNS]
TRAINING_COLUMNS = ["event_year", *NUMERIC_PREDICTORS, *CATEGORICAL_PREDICTORS, LABEL]

# Code systems: name, code column and title column in staging.
CODE_SYSTEMS = [
    ("nature", "nature_code", "nature_title"),
    ("body_part", "body_part_code", "body_part_title"),
    ("event", "event_code", "event_title"),
    ("source", "source_code", "source_title"),
]

# Title columns of the case table by the name of their classification.
TITLE_SYSTEMS = [
    ("nature", "nature_title"),
    ("body_part", "body_part_title"),
    ("event", "event_title"),
    ("source", "source_title"),
    ("secondary_source", "secondary_source_title"),
]

# Text that the raw-file reader treats as a missing value (the common CSV NULL tokens).
NULL_TOKENS = frozenset([
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
])
