"""Declared schemas of the landing tables, staging tables and outputs.

Raw inputs are read with these schemas instead of inference wherever the
layout is known, so scans never need an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The eighteen log columns of a listening event, in staging order.
EVENT_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
    "length", "level", "location", "method", "page", "registration",
    "sessionId", "song", "status", "ts", "userAgent", "userId",
]

STAGING_EVENTS = _schema(
    ("artist", StringType()),
    ("auth", StringType()),
    ("firstName", StringType()),
    ("gender", StringType()),
    ("itemInSession", IntegerType()),
    ("lastName", StringType()),
    ("length", DoubleType()),
    ("level", StringType()),
    ("location", StringType()),
    ("method", StringType()),
    ("page", StringType()),
    ("registration", DoubleType()),
    ("sessionId", IntegerType()),
    ("song", StringType()),
    ("status", IntegerType()),
    ("ts", LongType()),
    ("userAgent", StringType()),
    ("userId", IntegerType()),
)

LISTEN_EVENTS = StructType(STAGING_EVENTS.fields + [StructField("src_file", StringType(), True)])

# Daily event CSV files: the log columns without userAgent; times read as double.
EVENT_CSV = _schema(
    *[
        (f.name, DoubleType() if f.name == "ts" else f.dataType)
        for f in STAGING_EVENTS.fields
        if f.name != "userAgent"
    ]
)

# Staging copy of the song catalog (one JSON object per song record).
STAGING_SONGS = _schema(
    ("num_songs", IntegerType()),
    ("artist_id", StringType()),
    ("artist_latitude", DoubleType()),
    ("artist_longitude", DoubleType()),
    ("artist_location", StringType()),
    ("artist_name", StringType()),
    ("song_id", StringType()),
    ("title", StringType()),
    ("duration", DoubleType()),
    ("year", IntegerType()),
)

CUSTOMER = _schema(
    ("customerName", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("birthday", StringType()),
    ("serialNumber", StringType()),
    ("registrationDate", LongType()),
    ("lastUpdateDate", LongType()),
    ("shareWithResearchAsOfDate", LongType()),
    ("shareWithPublicAsOfDate", LongType()),
    ("shareWithFriendsAsOfDate", LongType()),
)
CUSTOMER_COLUMNS = CUSTOMER.fieldNames()

ACCELEROMETER = _schema(
    ("user", StringType()),
    ("timeStamp", LongType()),
    ("x", DoubleType()),
    ("y", DoubleType()),
    ("z", DoubleType()),
)

ACCELEROMETER_TRUSTED = _schema(
    ("user", StringType()),
    ("timeStamp", LongType()),
    ("x", FloatType()),
    ("y", FloatType()),
    ("z", FloatType()),
)

STEP_TRAINER = _schema(
    ("sensorReadingTime", LongType()),
    ("serialNumber", StringType()),
    ("distanceFromObject", IntegerType()),
)

TRAINING_PAIRS = StructType(ACCELEROMETER_TRUSTED.fields + STEP_TRAINER.fields)

# Play extract kept for the keyed lookup tables.
PLAY_EXTRACT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "sessionId", "song", "userId",
]
PLAY_EXTRACT = _schema(*[(c, STAGING_EVENTS[c].dataType) for c in PLAY_EXTRACT_COLUMNS])

# Star schema tables.
SONGPLAY_TABLE = _schema(
    ("song_play_id", StringType()),
    ("start_time", TimestampNTZType()),
    ("user_id", IntegerType()),
    ("level", StringType()),
    ("song_id", StringType()),
    ("artist_id", StringType()),
    ("session_id", IntegerType()),
    ("location", StringType()),
    ("user_agent", StringType()),
)
SONGPLAY_TABLE_IDENTITY = _schema(
    ("song_play_id", LongType()),
    *[(f.name, f.dataType) for f in SONGPLAY_TABLE.fields[1:]],
)
USER_TABLE = _schema(
    ("user_id", IntegerType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("gender", StringType()),
    ("level", StringType()),
)
SONG_TABLE = _schema(
    ("song_id", StringType()),
    ("title", StringType()),
    ("artist_id", StringType()),
    ("year", IntegerType()),
    ("duration", DoubleType()),
)
ARTIST_TABLE = _schema(
    ("artist_id", StringType()),
    ("name", StringType()),
    ("location", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)
TIME_TABLE = _schema(
    ("start_time", TimestampNTZType()),
    ("hour", IntegerType()),
    ("day", IntegerType()),
    ("week", IntegerType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
    ("weekday", IntegerType()),
)
# Target of the starter warehouse layout: month and weekday stored as text.
STARTER_TIME_TABLE = _schema(
    ("start_time", TimestampNTZType()),
    ("hour", IntegerType()),
    ("day", IntegerType()),
    ("week", IntegerType()),
    ("month", StringType()),
    ("year", IntegerType()),
    ("weekday", StringType()),
)
