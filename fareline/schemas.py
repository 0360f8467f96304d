"""Schemas of the landed tables and the constants of the fixed fare model."""

from __future__ import annotations

from pyspark.sql import types as T

# One record copied from a message topic: ride, weather and enriched topics share it.
ENVELOPE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Landed responses of the weather web service, one per poll.
WEATHER_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Log of drivers registering and ending rides.
RIDE_LIFECYCLE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("driver", T.StringType()),
        T.StructField("ride_id", T.StringType()),
        T.StructField("action", T.StringType()),
    ]
)

# Cities whose weather is polled.
POLL_LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("latitude", T.FloatType()),
    ]
)

# Past trips with known fares, with the column names spelt as the export spells them.
TRAINING_COLUMNS = [
    "fare_amount",
    "pickup_longtitude",
    "pickup_lattitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
    "temp",
    "humidity",
]
FARE_TRAINING = T.StructType([T.StructField(c, T.DoubleType()) for c in TRAINING_COLUMNS])

# The seven model features in the order the model adds them, training spelling.
FEATURES = TRAINING_COLUMNS[1:]
LABEL = "fare_amount"

# Renames applied once when the training export is read.
TRAINING_RENAMES = {
    "pickup_longtitude": "pickup_longitude",
    "pickup_lattitude": "pickup_latitude",
    "temp": "temp_c",
}

# Typed rides decoded from ride records.
RIDE_COLUMNS = [
    "ride_id",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
]

# Weights of the fixed fare model, in the order they are added: pickup longitude,
# pickup latitude, dropoff longitude, dropoff latitude, passenger count,
# temperature in Celsius, humidity. The intercept is added last.
FARE_WEIGHTS = (
    108.25959144592395,
    -68.41790849100914,
    63.47345978037886,
    -41.653077079072844,
    0.0019072719658659212,
    0.0013675221694017566,
    -0.006613949833751723,
)
FARE_INTERCEPT = 17203.080732895916

# Kelvin to Celsius offset.
KELVIN_OFFSET = 273.15

# The city every ride is re-keyed to before it meets the weather.
DEFAULT_CITY = "NY"

# Field separator of all wire records.
SEP = "|"
