"""Schemas of messages, posts, scored posts and lexicon tables."""

from pyspark.sql import types as T

POST_FIELDS = ("id", "user", "text", "platform", "timestamp")
STRING_FIELDS = ("id", "user", "text", "platform")

# A post as its producer writes it: four strings and epoch seconds.
POST_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in STRING_FIELDS]
    + [T.StructField("timestamp", T.DoubleType(), True)]
)

# A scored post: the post fields, then the score the scoring job appended.
SCORED_SCHEMA = T.StructType(
    POST_SCHEMA.fields + [T.StructField("sentiment_score", T.FloatType(), True)]
)

# A message as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

LEXICON_SCHEMA = T.StructType(
    [T.StructField("token", T.StringType(), False), T.StructField("valence", T.DoubleType(), True)]
)

MODIFIER_SCHEMA = T.StructType(
    [T.StructField("token", T.StringType(), False), T.StructField("kind", T.StringType(), False)]
)
