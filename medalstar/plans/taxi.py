"""Names, types and label rules of the taxi-trip tables.

This is the only module that knows taxi column names; the operators are generic.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The raw yellow file's 19 columns, in stored order; the prepared feeds keep them.
RAW_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "Airport_fee",
]

RAW_YELLOW_SCHEMA = StructType(
    [
        StructField("VendorID", IntegerType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", DoubleType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("payment_type", LongType()),
    ]
    + [StructField(c, DoubleType()) for c in RAW_COLUMNS[10:]]
)

# The prepared feeds: the raw columns, then the pickup day and the source tag.
PREPARED_YELLOW_SCHEMA = StructType(
    RAW_YELLOW_SCHEMA.fields + [StructField("date", DateType()), StructField("taxi", StringType())]
)
PREPARED_GREEN_SCHEMA = StructType(
    [f if f.name != "payment_type" else StructField("payment_type", DoubleType()) for f in RAW_YELLOW_SCHEMA.fields]
    + [StructField("date", DateType()), StructField("taxi", StringType())]
)

# Green's pickup and drop-off names, and the yellow names they take.
GREEN_TIMESTAMPS = {"lpep_pickup_datetime": "tpep_pickup_datetime", "lpep_dropoff_datetime": "tpep_dropoff_datetime"}

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
MONTH_START = "2024-01-01 00:00:00"
MONTH_END = "2024-02-01 00:00:00"

# Bronze: lower-case names in raw order, then date and taxi.
BRONZE_COLUMNS = [c.lower() for c in RAW_COLUMNS] + ["date", "taxi"]
CODE_COLUMNS = ["vendorid", "passenger_count", "ratecodeid", "pulocationid", "dolocationid", "payment_type"]
# The nine money columns of a bronze table, in stored order.
BRONZE_AMOUNTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge", "airport_fee",
]
# The eight parts that the fact keeps and adds up to its own total, in fact order.
FACT_AMOUNTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "congestion_surcharge",
    "improvement_surcharge", "airport_fee",
]

BRONZE_SCHEMA = StructType(
    [
        StructField("vendorid", LongType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecodeid", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pulocationid", LongType()),
        StructField("dolocationid", LongType()),
        StructField("payment_type", LongType()),
    ]
    + [StructField(c, StringType()) for c in BRONZE_AMOUNTS]
    + [StructField("date", StringType()), StructField("taxi", StringType())]
)

# The bronze suite's 20 required columns, in the order the suite lists them.
BRONZE_REQUIRED = [
    "date", "taxi", "extra", "mta_tax", "vendorid", "ratecodeid", "tip_amount", "airport_fee",
    "fare_amount", "dolocationid", "pulocationid", "payment_type", "tolls_amount", "trip_distance",
    "passenger_count", "store_and_fwd_flag", "congestion_surcharge", "tpep_pickup_datetime",
    "improvement_surcharge", "tpep_dropoff_datetime",
]
BRONZE_MISSING_LIMIT = 10.0

# The 20 fields a bronze row needs to become a fact row, in the order reports list them.
FACT_REQUIRED = [
    "vendorid", "ratecodeid", "store_and_fwd_flag", "trip_distance", "tpep_pickup_datetime",
    "tpep_dropoff_datetime", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "congestion_surcharge", "improvement_surcharge", "airport_fee", "date", "taxi", "pulocationid",
    "dolocationid", "payment_type", "passenger_count",
]

YELLOW = "YELLOW"
GREEN = "GREEN"
BRONZE_TABLES = ("yellow", "green")

# Payment codes and their labels; any other code, and NULL, is 'Unknown'.
PAYMENT_LABELS = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge (free ride)"),
    (4, "Dispute (payment issue)"),
    (5, "Account"),
    (6, "Prepaid"),
    (0, "Unknown or Fraud"),
]
PAYMENT_DEFAULT = "Unknown"

# Location labels by inclusive zone-id range; the first matching rule wins.  These are
# fixed id ranges, not a geographic lookup, and can be replaced as settings.
ZONE_NAMES = [
    (1, 100, "Downtown Manhattan"),
    (101, 200, "Brooklyn Residential"),
    (201, 250, "Queens Commercial"),
    (251, 300, "Bronx Suburban"),
]
ZONE_DEFAULT = "Other Zone"
BOROUGHS = [(1, 100, "Manhattan"), (101, 200, "Brooklyn"), (201, 250, "Queens"), (251, 300, "Bronx")]
BOROUGH_DEFAULT = "Unknown"
SERVICE_ZONE_OVERRIDES = [((1, 50, 100), "Airport")]
SERVICE_ZONES = [(1, 100, "Business"), (101, 200, "Residential"), (201, 250, "Commercial")]
SERVICE_ZONE_DEFAULT = "Other"
AFFLUENCE = [(1, 50, "High"), (51, 150, "Medium"), (151, 250, "Low")]
AFFLUENCE_DEFAULT = "Unknown"

# Silver and gold table names.
DIM_PASSENGER_COUNT = "silver_dim_passenger_count"
DIM_TAXI = "silver_dim_taxi"
DIM_DATE = "silver_dim_date"
DIM_PAYMENT_TYPE = "silver_dim_payment_type"
DIM_LOCATION = "silver_dim_location"
FACT_TABLE = "silver_fact_table"
GOLD_GENERAL_KPI = "gold_general_kpi"
GOLD_MAP_ANALYSIS = "gold_map_analysis"
SILVER_TABLES = [DIM_PASSENGER_COUNT, DIM_TAXI, DIM_DATE, DIM_PAYMENT_TYPE, DIM_LOCATION, FACT_TABLE]
GOLD_TABLES = [GOLD_GENERAL_KPI, GOLD_MAP_ANALYSIS]
