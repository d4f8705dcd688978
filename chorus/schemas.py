"""Declared schemas of every dataset the jobs read or write.

Nothing in the library infers a schema: raw statuses, message topics, wire
records and stored points are all read against these declarations.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A raw status as delivered by the streaming service.
STATUS = StructType(
    [
        StructField("id_str", StringType()),
        StructField("created_at", TimestampType()),
        StructField("text", StringType()),
        StructField("truncated", BooleanType()),
        StructField("extended_tweet", StructType([StructField("full_text", StringType())])),
        StructField(
            "user",
            StructType(
                [
                    StructField("id_str", StringType()),
                    StructField("screen_name", StringType()),
                ]
            ),
        ),
        StructField("lang", StringType()),
    ]
)

# One fetch of a place's trend list.
TREND = StructType(
    [
        StructField("name", StringType()),
        StructField("query", StringType()),
        StructField("tweet_volume", LongType()),
    ]
)
TREND_SNAPSHOT = StructType(
    [
        StructField("woeid", LongType()),
        StructField("as_of", TimestampType()),
        StructField("trends", ArrayType(TREND)),
    ]
)

# The flat seven-field post the producer publishes.
POST = StructType(
    [
        StructField("tweet_id", StringType()),
        StructField("created_at", TimestampType()),
        StructField("user_name", StringType()),
        StructField("user_id", StringType()),
        StructField("retweet", BooleanType()),
        StructField("tweet_body", StringType()),
        StructField("tags", StringType()),
    ]
)
POST_FIELDS = [f.name for f in POST.fields]

# A scored post: the post with its cleaned body and a score.
SCORED = StructType(POST.fields + [StructField("score", DoubleType())])
SCORED_FIELDS = [f.name for f in SCORED.fields]

# A landed message of a topic (the shape of a Kafka record).
MESSAGE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# A stored time-series point.
POINT = StructType(
    [
        StructField("measurement", StringType()),
        StructField("tag", StringType()),
        StructField("time", TimestampType()),
        StructField("tweet_id", StringType()),
        StructField("user_id", StringType()),
        StructField("score", DoubleType()),
        StructField("retweet", LongType()),
        StructField("day", DateType()),
        StructField("batch_id", LongType()),
    ]
)
POINT_FIELDS = [f.name for f in POINT.fields]

LEXICON = StructType([StructField("token", StringType()), StructField("valence", DoubleType())])
MODIFIERS = StructType([StructField("token", StringType()), StructField("kind", StringType())])
IDIOMS = StructType([StructField("phrase", StringType()), StructField("valence", DoubleType())])
EMOJI = StructType([StructField("symbol", StringType()), StructField("description", StringType())])
