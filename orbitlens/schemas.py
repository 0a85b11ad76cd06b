"""Declared schemas: the catalogue, the landed feed responses, the feed
document and the approach topic.  Jobs read with these instead of inferring."""

from pyspark.sql import types as T


def columns(**types: type[T.DataType]) -> T.StructType:
    """A schema of nullable columns."""
    return T.StructType([T.StructField(name, kind()) for name, kind in types.items()])


# The catalogue extract's 32 columns, in landing order.
CATALOGUE_COLUMNS = [
    ("id", T.StringType()), ("spkid", T.LongType()), ("full_name", T.StringType()),
    ("pdes", T.StringType()), ("name", T.StringType()), ("prefix", T.StringType()),
    ("neo", T.StringType()), ("pha", T.StringType()), ("H", T.DoubleType()),
    ("diameter", T.DoubleType()), ("albedo", T.DoubleType()), ("diameter_sigma", T.DoubleType()),
    ("orbit_id", T.StringType()), ("epoch", T.DoubleType()), ("epoch_mjd", T.IntegerType()),
    ("epoch_cal", T.DoubleType()), ("equinox", T.StringType()), ("e", T.DoubleType()),
    ("a", T.DoubleType()), ("q", T.DoubleType()), ("i", T.DoubleType()), ("om", T.DoubleType()),
    ("w", T.DoubleType()), ("ad", T.DoubleType()), ("n", T.DoubleType()), ("per", T.DoubleType()),
    ("per_y", T.DoubleType()), ("moid", T.DoubleType()), ("moid_ld", T.DoubleType()),
    ("sigma_e", T.DoubleType()), ("class", T.StringType()), ("rms", T.DoubleType()),
]
CATALOGUE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CATALOGUE_COLUMNS])

ORBIT_CLASS_SCHEMA = T.StructType([
    T.StructField("class", T.StringType()), T.StructField("class_name", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("is_neo_class", T.BooleanType()),
])

FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("request_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FEED_APPROACH_SCHEMA = T.StructType([
    T.StructField("close_approach_date", T.StringType()),
    T.StructField("close_approach_date_full", T.StringType()),
    T.StructField("epoch_date_close_approach", T.LongType()),
    T.StructField("relative_velocity", T.StructType([T.StructField("kilometers_per_hour", T.StringType())])),
    T.StructField("miss_distance", T.StructType([T.StructField("kilometers", T.StringType())])),
])
_RANGE = T.StructType([
    T.StructField("estimated_diameter_min", T.DoubleType()),
    T.StructField("estimated_diameter_max", T.DoubleType()),
])
FEED_OBJECT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("estimated_diameter", T.StructType([T.StructField("meters", _RANGE)])),
    T.StructField("is_potentially_hazardous_asteroid", T.BooleanType()),
    # Approaches stay text here, so that an odd one doesn't void the others.
    T.StructField("close_approach_data", T.ArrayType(T.StringType())),
])
# A feed response with the list under each date key as text; the corrupt-record column
# receives the text of bodies that are not JSON objects of this shape.
FEED_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("near_earth_objects", T.MapType(T.StringType(), T.StringType())),
    T.StructField("_corrupt_record", T.StringType()),
])

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()), T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

APPROACH_RECORD_FIELDS = [
    "asteroid_name", "estimated_diameter", "close_approach_date_time",
    "velocity_km_h", "distance_to_earth_km", "is_potentially_hazardous_asteroid",
]
