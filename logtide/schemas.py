"""Record layouts shared by every job.

Column names and their order are part of the wire format: serialised records
follow the order of ``ENRICHED_COLUMNS``, with its mix of snake and camel case.
"""

from pyspark.sql import types as T

LOG_FIELDS = [
    T.StructField("host", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("datetime", T.TimestampType()),
    T.StructField("req_method", T.StringType()),
    T.StructField("req_url", T.StringType()),
    T.StructField("req_protocol", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("user_agent", T.StringType()),
]

GEO_FIELDS = [
    T.StructField("countryCode", T.StringType()),
    T.StructField("countryName", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("postalCode", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("regionCode", T.StringType()),
    T.StructField("continentCode", T.StringType()),
    T.StructField("timezone", T.StringType()),
]

LOG_COLUMNS = [f.name for f in LOG_FIELDS]
GEO_COLUMNS = [f.name for f in GEO_FIELDS]
GEO_STRING_COLUMNS = [f.name for f in GEO_FIELDS if isinstance(f.dataType, T.StringType)]
GEO_POINT_COLUMNS = ["latitude", "longitude"]
ENRICHED_COLUMNS = LOG_COLUMNS + GEO_COLUMNS

ACCESS_LOG = T.StructType(LOG_FIELDS)
LOCATION = T.StructType(GEO_FIELDS)
ENRICHED = T.StructType(LOG_FIELDS + GEO_FIELDS)

# A topic record as Spark's Kafka source delivers it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
TOPIC_ID_COLUMNS = ["topic", "partition", "offset"]

LOG_FILE_LINE = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_modified", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

GEO_NETWORK = T.StructType([T.StructField("network", T.StringType())] + GEO_FIELDS)

CLIENT_LABEL = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("labelled_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])
