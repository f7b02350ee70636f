"""Declared schemas and column roles of the rental-price model.

A listing is one row of a short-term rental export; a price request is the
eleven inputs a client sends to have a listing priced.  Everything else in the
package takes column names from here, so a team with other column names can
pass its own lists to the functions instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 listing columns, in export order, with the types a CSV reader with
# type inference gives them.
LISTING_FIELDS = [
    ("id", T.StringType()),
    ("name", T.StringType()),
    ("price", T.DoubleType()),
    ("bedrooms", T.DoubleType()),
    ("bathrooms", T.DoubleType()),
    ("room_type", T.StringType()),
    ("square_feet", T.DoubleType()),
    ("host_is_superhost", T.DoubleType()),
    ("state", T.StringType()),
    ("cancellation_policy", T.StringType()),
    ("security_deposit", T.DoubleType()),
    ("cleaning_fee", T.DoubleType()),
    ("extra_people", T.DoubleType()),
    ("number_of_reviews", T.IntegerType()),
    ("price_per_bedroom", T.DoubleType()),
    ("review_scores_rating", T.DoubleType()),
    ("instant_bookable", T.DoubleType()),
]
LISTING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LISTING_FIELDS])
LISTING_COLUMNS = [n for n, _ in LISTING_FIELDS]

# The header line of an export file: the listing columns joined by commas.
EXPORT_HEADER = ",".join(LISTING_COLUMNS)

# Model roles.  Continuous inputs are listed in vector-slot order.
CONTINUOUS = [
    "bathrooms",
    "bedrooms",
    "security_deposit",
    "cleaning_fee",
    "extra_people",
    "number_of_reviews",
    "review_scores_rating",
]
CATEGORICAL = ["room_type", "host_is_superhost", "cancellation_policy", "instant_bookable"]
LABEL = "price"
KEY = "id"
MODEL_COLUMNS = CONTINUOUS + CATEGORICAL + [LABEL]
FLAG_COLUMNS = ["host_is_superhost", "instant_bookable"]

# Output columns the fitted chain appends, in the order it appends them.
UNSCALED = "unscaled_continuous_features"
SCALED = "scaled_continuous_features"
FEATURES = "features"
PREDICTION = "price_prediction"
INDEX_COLUMNS = [f"{c}_index" for c in CATEGORICAL]

# The scoring request: eleven inputs in the order a client sends them.
REQUEST_INPUTS = [
    "bedrooms",
    "bathrooms",
    "room_type",
    "host_is_superhost",
    "cancellation_policy",
    "security_deposit",
    "cleaning_fee",
    "extra_people",
    "number_of_reviews",
    "review_scores_rating",
    "instant_bookable",
]
TEXT_INPUTS = {"room_type", "cancellation_policy"}
REQUEST_INPUT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType() if c in TEXT_INPUTS else T.DoubleType(), True)
        for c in REQUEST_INPUTS
    ]
)

# A stored delivery of a request: identifiers and times around the inputs.
REQUEST_FIELDS = [
    ("request_id", T.LongType()),
    ("listing_id", T.StringType()),
    ("sent_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
] + [(f.name, f.dataType) for f in REQUEST_INPUT_SCHEMA.fields]
REQUEST_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REQUEST_FIELDS])
REQUEST_COLUMNS = [n for n, _ in REQUEST_FIELDS]
