"""Declared schemas of the delivered tables.

Reading with a declared schema skips inference, keeps types stable across
deliveries and lets the Parquet reader prune every column a job does not use.
"""

from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


BUSINESS = _struct(
    ("business_id", _S), ("name", _S), ("address", _S), ("city", _S), ("state", _S),
    ("postal_code", _S), ("latitude", _D), ("longitude", _D), ("stars", _D),
    ("review_count", _I), ("is_open", _I), ("attributes", _S), ("categories", _S),
    ("hours", _S),
)

CHECKIN = _struct(("business_id", _S), ("date", _S))

# The eleven compliment counters of a user, in delivery order.
COMPLIMENT_KINDS = ("hot", "more", "profile", "cute", "list", "note", "plain", "cool",
                    "funny", "writer", "photos")

REVIEWER = _struct(
    ("user_id", _S), ("name", _S), ("review_count", _L), ("member_since", _S),
    ("useful", _L), ("funny", _L), ("cool", _L), ("elite", _S), ("friends", _S),
    ("fans", _L), ("average_stars", T.FloatType()),
    *[(f"compliment_{kind}", _L) for kind in COMPLIMENT_KINDS],
)

TIP = _struct(("text", _S), ("date", _S), ("compliment_count", _I), ("business_id", _S),
              ("user_id", _S))

TIP_FEED = _struct(("value", _S), ("received_at", T.TimestampType()))

SCHEMAS = {
    "business": BUSINESS,
    "checkin": CHECKIN,
    "reviewer": REVIEWER,
    "tip": TIP,
    "tip_feed": TIP_FEED,
}
