"""The raw trip schema and its staging rules."""

from plumbline.operators.staging import Field, StagingConfig
from plumbline.records import Schema

TRIP_KEY = "trip_id"
TRIP_DATE = "trip_date"
RAW_PICKUP_DATE = "to_date(tpep_pickup_datetime)"
STAGED_PICKUP_DATE = "to_date(pickup_datetime)"

RAW_TRIP: Schema = {
    "trip_id": "bigint",
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "int",
    "dolocationid": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

STAGING = StagingConfig(
    fields=(
        Field("trip_id", "trip_id", "bigint"),
        Field("vendorid", "vendor_id", "int"),
        Field("pulocationid", "pickup_location_id", "int"),
        Field("dolocationid", "dropoff_location_id", "int"),
        Field("ratecodeid", "rate_code_id", "int"),
        Field("payment_type", "payment_type", "int"),
        Field("tpep_pickup_datetime", "pickup_datetime", "timestamp_ntz"),
        Field("tpep_dropoff_datetime", "dropoff_datetime", "timestamp_ntz"),
        Field("passenger_count", "passenger_count", "int"),
        Field("trip_distance", "trip_distance", "double"),
        Field("fare_amount", "fare_amount", "double"),
        Field("extra", "extra", "double"),
        Field("mta_tax", "mta_tax", "double"),
        Field("tip_amount", "tip_amount", "double"),
        Field("tolls_amount", "tolls_amount", "double"),
        Field("improvement_surcharge", "improvement_surcharge", "double"),
        Field("total_amount", "total_amount", "double"),
        Field("congestion_surcharge", "congestion_surcharge", "double"),
        Field("airport_fee", "airport_fee", "double"),
        Field("store_and_fwd_flag", "store_and_fwd_flag", "string"),
    ),
    required={
        "null_pickup": "tpep_pickup_datetime",
        "null_dropoff": "tpep_dropoff_datetime",
        "null_passengers": "passenger_count",
        "null_distance": "trip_distance",
        "null_fare": "fare_amount",
    },
    conditions={
        "fare_not_positive": "fare_amount > 0D",
        "not_forward": "tpep_dropoff_datetime > tpep_pickup_datetime",
    },
)
