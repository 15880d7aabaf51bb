"""Consent-filtered sensor zones: landing -> trusted -> curated -> training.

Customers agree to research use through ``shareWithResearchAsOfDate``; a
NULL or 0 means no consent.  Readings reach the trusted zone only through a
consenting customer: accelerometer readings by email, step-trainer readings
by the serial number of a curated customer.

The landing-zone promotions keep one output row per matching customer row:
a reading whose email two customer rows share appears twice.  They join against the
customer side reduced to one row per key with a repeat count and replicate
matches by that count, so the build side of the join is as small as the
set of keys and a shared email or serial costs no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.time import epoch_millis_to_timestamp, epoch_ms_to_date
from tributary.operators.dedup import pick_one_per_key
from tributary.schemas import CUSTOMER_COLUMNS

RESEARCH_CONSENT = "shareWithResearchAsOfDate"


def has_consent(column: str = RESEARCH_CONSENT) -> Column:
    """True when a consent date is present: neither NULL nor 0."""
    c = F.col(column)
    return c.isNotNull() & (c != F.lit(0))


def customer_trusted(customers: DataFrame) -> DataFrame:
    """Customer rows with research consent, all ten columns unchanged."""
    return customers.where(has_consent())


def _narrow_axes(df: DataFrame) -> DataFrame:
    return df.select(
        "user", "timeStamp",
        F.col("x").cast("float").alias("x"),
        F.col("y").cast("float").alias("y"),
        F.col("z").cast("float").alias("z"),
    )


def _replicate(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (the count column is dropped)."""
    return df.withColumn("_rep", F.explode(F.array_repeat(F.lit(0), F.col(count_col).cast("int")))).drop(
        "_rep", count_col
    )


def keep_other_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not among ``keys``, repeats included.

    Repeats are counted before the join and restored after it, so only distinct
    rows are shuffled."""
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_m"))
    return _replicate(counted.join(keys, key, "left_anti"), "_m").select(*rows.columns)


def unseen(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """The distinct rows that ``earlier`` does not hold, NULL equal to NULL.

    One grouping of both sides, so repeats leave before anything is shuffled."""
    both = rows.withColumn("_new", F.lit(True)).union(earlier.withColumn("_new", F.lit(False)))
    return both.groupBy(*rows.columns).agg(F.min("_new").alias("_new")).where("_new").drop("_new")


def accelerometer_trusted(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per (reading, trusted customer row) with user = email (exact);
    axes narrowed to 32-bit float; no customer column kept."""
    owners = trusted.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("user")).agg(
        F.count(F.lit(1)).alias("_m")
    )
    return _narrow_axes(_replicate(readings.join(owners, "user"), "_m"))


def accelerometer_trusted_once(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Readings whose user is the email of some trusted customer, each input
    row kept once however many customer rows share the email (semi-join)."""
    owners = trusted.select(F.col("email").alias("user")).where(F.col("user").isNotNull()).distinct()
    return _narrow_axes(readings.join(owners, "user", "left_semi"))


def customer_curated(trusted: DataFrame, trusted_readings: DataFrame) -> DataFrame:
    """Trusted customers with at least one trusted reading (user = email), one
    row per (email, serialNumber, registrationDate).

    A semi-join against the distinct reading users, rather than a join
    followed by deduplication, never multiplies a customer by its readings.
    """
    users = trusted_readings.select(F.col("user").alias("email")).distinct()
    qualifying = trusted.join(users, "email", "left_semi")
    keys = ["email", "serialNumber", "registrationDate"]
    others = [c for c in CUSTOMER_COLUMNS if c not in keys]
    # The smallest of the group's rows: any one is valid, this one is reproducible.
    picked = qualifying.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in CUSTOMER_COLUMNS])


def step_trainer_trusted(steps: DataFrame, curated: DataFrame) -> DataFrame:
    """One row per (device reading, curated customer row) with equal serial
    number; shared serials multiply readings, as the promotion does."""
    holders = curated.where(F.col("serialNumber").isNotNull()).groupBy("serialNumber").agg(
        F.count(F.lit(1)).alias("_m")
    )
    joined = steps.join(holders, "serialNumber")
    return _replicate(joined, "_m").select("sensorReadingTime", "serialNumber", "distanceFromObject")


def machine_learning_curated(accel_trusted: DataFrame, step_trusted: DataFrame) -> DataFrame:
    """Distinct pairs of trusted accelerometer and device readings taken at
    the same millisecond, whoever owns them.

    Both sides are deduplicated before the join; pairs of distinct rows are
    already distinct, so no DISTINCT over the (much larger) join result is
    needed.
    """
    a = accel_trusted.select("user", "timeStamp", "x", "y", "z").distinct()
    s = step_trusted.select("sensorReadingTime", "serialNumber", "distanceFromObject").distinct()
    return a.join(s, a.timeStamp == s.sensorReadingTime).select(
        "user", "timeStamp", "x", "y", "z", "sensorReadingTime", "serialNumber", "distanceFromObject"
    )


def owner_aware_training_pairs(
    accel_trusted: DataFrame, step_trusted: DataFrame, curated: DataFrame
) -> DataFrame:
    """Training pairs whose accelerometer user and device serial belong to the
    same curated customer, at equal times; distinct rows.

    Joining on (serial, time) instead of time alone avoids pairing the
    readings of different people that merely share a timestamp.
    """
    a = accel_trusted.select("user", "timeStamp", "x", "y", "z").distinct()
    s = step_trusted.select("sensorReadingTime", "serialNumber", "distanceFromObject").distinct()
    owners = curated.select(F.col("email").alias("user"), "serialNumber").distinct()
    a_owned = a.join(owners, "user")
    return a_owned.join(
        s,
        (a_owned.serialNumber == s.serialNumber) & (a_owned.timeStamp == s.sensorReadingTime),
    ).select(
        "user", "timeStamp", "x", "y", "z", "sensorReadingTime", s.serialNumber, "distanceFromObject"
    )


# Latest registration first; ties by later update, then smallest text fields,
# then latest consent dates; NULL ranks below every value.
LATEST_CUSTOMER_ORDER = [
    ("registrationDate", "desc"),
    ("lastUpdateDate", "desc"),
    ("serialNumber", "asc"),
    ("customerName", "asc"),
    ("phone", "asc"),
    ("birthday", "asc"),
    ("shareWithResearchAsOfDate", "desc"),
    ("shareWithPublicAsOfDate", "desc"),
    ("shareWithFriendsAsOfDate", "desc"),
]


def latest_customer_per_email(customers: DataFrame) -> DataFrame:
    """One customer row per non-NULL email: its most recent registration."""
    picked = pick_one_per_key(
        customers.where(F.col("email").isNotNull()), ["email"], LATEST_CUSTOMER_ORDER
    )
    return picked.select(*CUSTOMER_COLUMNS)


def reduced_connected_rows(customers: DataFrame, accel: DataFrame, steps: DataFrame) -> DataFrame:
    """The latest customer row per email (row_num = 1, no consent filter)
    joined to its accelerometer readings and to device readings of its serial
    at the same time; distinct rows, serial number emitted once.

    Readings are deduplicated before the joins, and the customer side holds
    one row per email, so the joined rows are already distinct.
    """
    c = latest_customer_per_email(customers).withColumn("row_num", F.lit(1))
    a = accel.select("user", "timeStamp", "x", "y", "z").distinct()
    s = steps.select("sensorReadingTime", "serialNumber", "distanceFromObject").distinct()
    ca = c.join(a, c.email == a.user)
    cas = ca.join(
        s, (ca.serialNumber == s.serialNumber) & (ca.timeStamp == s.sensorReadingTime)
    )
    return cas.select(
        *[c[name] for name in CUSTOMER_COLUMNS],
        "row_num", "user", "timeStamp", "x", "y", "z", "sensorReadingTime", "distanceFromObject",
    )


_TRUSTED_CUSTOMERS_SQL = """(SELECT * FROM customer_records
  WHERE shareWithResearchAsOfDate IS NOT NULL AND shareWithResearchAsOfDate <> 0)"""

CUSTOMER_LANDING_TO_TRUSTED_SQL = f"SELECT * FROM {_TRUSTED_CUSTOMERS_SQL}"

_ACCEL_TRUSTED_SQL = f"""(SELECT a.user, a.timeStamp, CAST(a.x AS FLOAT) AS x, CAST(a.y AS FLOAT) AS y,
        CAST(a.z AS FLOAT) AS z
 FROM accelerometer_records a JOIN {_TRUSTED_CUSTOMERS_SQL} c ON a.user = c.email)"""

ACCELEROMETER_LANDING_TO_TRUSTED_SQL = f"SELECT * FROM {_ACCEL_TRUSTED_SQL}"

ACCELEROMETER_TRUSTED_ONCE_SQL = f"""
SELECT a.user, a.timeStamp, CAST(a.x AS FLOAT) AS x, CAST(a.y AS FLOAT) AS y, CAST(a.z AS FLOAT) AS z
FROM accelerometer_records a
WHERE a.user IN (SELECT email FROM {_TRUSTED_CUSTOMERS_SQL})
"""

# Curated rows: the key columns are fixed, the other seven come from one
# qualifying row, so this SQL states the keys only.
CUSTOMER_CURATED_KEYS_SQL = f"""
SELECT DISTINCT c.email, c.serialNumber, c.registrationDate
FROM {_TRUSTED_CUSTOMERS_SQL} c
WHERE c.email IN (SELECT user FROM {_ACCEL_TRUSTED_SQL})
"""

_CURATED_DISTINCT_SQL = f"""(SELECT c.*, row_number() OVER (
      PARTITION BY c.email, c.serialNumber, c.registrationDate ORDER BY c.customerName) AS rn
   FROM {_TRUSTED_CUSTOMERS_SQL} c
   WHERE c.email IN (SELECT user FROM {_ACCEL_TRUSTED_SQL}))"""

_STEP_TRUSTED_SQL = f"""(SELECT s.sensorReadingTime, s.serialNumber, s.distanceFromObject
 FROM step_trainer_records s JOIN (SELECT * FROM {_CURATED_DISTINCT_SQL} WHERE rn = 1) c
   ON s.serialNumber = c.serialNumber)"""

STEP_TRAINER_LANDING_TO_TRUSTED_SQL = f"SELECT * FROM {_STEP_TRUSTED_SQL}"

MACHINE_LEARNING_CURATED_SQL = f"""
SELECT DISTINCT a.user, a.timeStamp, a.x, a.y, a.z, s.sensorReadingTime, s.serialNumber, s.distanceFromObject
FROM {_ACCEL_TRUSTED_SQL} a JOIN {_STEP_TRUSTED_SQL} s ON a.timeStamp = s.sensorReadingTime
"""

OWNER_AWARE_TRAINING_PAIRS_SQL = f"""
SELECT DISTINCT a.user, a.timeStamp, a.x, a.y, a.z, s.sensorReadingTime, s.serialNumber, s.distanceFromObject
FROM {_ACCEL_TRUSTED_SQL} a JOIN {_STEP_TRUSTED_SQL} s ON a.timeStamp = s.sensorReadingTime
WHERE EXISTS (SELECT 1 FROM {_CURATED_DISTINCT_SQL} c
              WHERE c.email = a.user AND c.serialNumber = s.serialNumber)
"""

LATEST_CUSTOMER_PER_EMAIL_SQL = """
SELECT customerName, email, phone, birthday, serialNumber, registrationDate, lastUpdateDate,
       shareWithResearchAsOfDate, shareWithPublicAsOfDate, shareWithFriendsAsOfDate
FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY
        registrationDate DESC NULLS LAST, lastUpdateDate DESC NULLS LAST,
        serialNumber ASC NULLS FIRST, customerName ASC NULLS FIRST, phone ASC NULLS FIRST,
        birthday ASC NULLS FIRST, shareWithResearchAsOfDate DESC NULLS LAST,
        shareWithPublicAsOfDate DESC NULLS LAST, shareWithFriendsAsOfDate DESC NULLS LAST) AS rn
      FROM customer_records WHERE email IS NOT NULL)
WHERE rn = 1
"""

REDUCED_CONNECTED_ROWS_SQL = f"""
SELECT DISTINCT c.customerName, c.email, c.phone, c.birthday, c.serialNumber, c.registrationDate,
       c.lastUpdateDate, c.shareWithResearchAsOfDate, c.shareWithPublicAsOfDate,
       c.shareWithFriendsAsOfDate, 1 AS row_num, a.user, a.timeStamp, a.x, a.y, a.z,
       s.sensorReadingTime, s.distanceFromObject
FROM ({LATEST_CUSTOMER_PER_EMAIL_SQL}) c
JOIN accelerometer_records a ON c.email = a.user
JOIN step_trainer_records s ON c.serialNumber = s.serialNumber AND a.timeStamp = s.sensorReadingTime
"""


def consent_timeline(customers: DataFrame) -> DataFrame:
    """Per customer email: registrations, first and latest registration, the
    number of serial numbers held, and when research, public and friends
    sharing were first granted across all registrations (NULL if never; a
    0 date means not granted).  Times are epoch-millisecond wall clocks."""
    def first_grant(column: str) -> Column:
        return epoch_millis_to_timestamp(F.min(F.when(has_consent(column), F.col(column))))

    return customers.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("registrations"),
        epoch_millis_to_timestamp(F.min("registrationDate")).alias("first_registration"),
        epoch_millis_to_timestamp(F.max("registrationDate")).alias("latest_registration"),
        F.count_distinct("serialNumber").alias("serial_numbers"),
        first_grant("shareWithResearchAsOfDate").alias("research_since"),
        first_grant("shareWithPublicAsOfDate").alias("public_since"),
        first_grant("shareWithFriendsAsOfDate").alias("friends_since"),
    )


CONSENT_TIMELINE_SQL = """
SELECT email, count(*) AS registrations,
       make_timestamp(min(registrationDate) * 1000) AS first_registration,
       make_timestamp(max(registrationDate) * 1000) AS latest_registration,
       count(DISTINCT serialNumber) AS serial_numbers,
       make_timestamp(min(shareWithResearchAsOfDate) FILTER (WHERE shareWithResearchAsOfDate <> 0) * 1000) AS research_since,
       make_timestamp(min(shareWithPublicAsOfDate) FILTER (WHERE shareWithPublicAsOfDate <> 0) * 1000) AS public_since,
       make_timestamp(min(shareWithFriendsAsOfDate) FILTER (WHERE shareWithFriendsAsOfDate <> 0) * 1000) AS friends_since
FROM customer_records WHERE email IS NOT NULL GROUP BY email
"""


# Curated customers: among a key's qualifying rows the smallest by the other
# seven columns (NULL lowest), as ``customer_curated`` picks it.
CUSTOMER_TRUSTED_TO_CURATED_SQL = f"""
SELECT customerName, email, phone, birthday, serialNumber, registrationDate, lastUpdateDate,
       shareWithResearchAsOfDate, shareWithPublicAsOfDate, shareWithFriendsAsOfDate
FROM (SELECT c.*, row_number() OVER (PARTITION BY c.email, c.serialNumber, c.registrationDate
        ORDER BY c.customerName NULLS FIRST, c.phone NULLS FIRST, c.birthday NULLS FIRST,
                 c.lastUpdateDate NULLS FIRST, c.shareWithResearchAsOfDate NULLS FIRST,
                 c.shareWithPublicAsOfDate NULLS FIRST, c.shareWithFriendsAsOfDate NULLS FIRST) AS rn
      FROM {_TRUSTED_CUSTOMERS_SQL} c
      WHERE c.email IN (SELECT user FROM {_ACCEL_TRUSTED_SQL}))
WHERE rn = 1
"""


def consecutive_gaps(times: DataFrame, key: str, time_col: str, chunk_ms: int) -> DataFrame:
    """(key, gap) for every pair of consecutive times of a key in ``times``
    (distinct (key, time) rows).  Gaps inside a (key, time chunk) come from a
    window over that chunk; the gap into a chunk reaches back to the
    previous chunk's last time through a per-chunk summary, so no window
    ever holds all of one key's times."""
    chunked = times.withColumn("_chunk", F.floor(F.col(time_col) / F.lit(chunk_ms)).cast("long"))
    keys = [key, "_chunk"]
    inside = chunked.select(
        key, (F.col(time_col) - F.lag(time_col).over(Window.partitionBy(*keys).orderBy(time_col))).alias("gap")
    ).where(F.col("gap").isNotNull())
    bounds = chunked.groupBy(*keys).agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    across = bounds.select(
        key, "_first", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk")).alias("_prev_last")
    ).where(F.col("_prev_last").isNotNull()).select(key, (F.col("_first") - F.col("_prev_last")).alias("gap"))
    return inside.unionByName(across)


def reading_cadence_profile(
    customers: DataFrame,
    accel: DataFrame,
    steps: DataFrame,
    chunk_ms: int = 3_600_000,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per accelerometer user: readings, distinct reading times, the median
    interval between consecutive distinct reading times (estimated, rank
    error about 1/accuracy; NULL with fewer than two times), and how many
    reading times meet a step-trainer reading at the same millisecond from
    a serial number that a customer row with this email holds.

    Intervals are found per (user, time chunk) with a window over the chunk;
    the first interval of a chunk reaches back to the previous chunk's last
    time through a per-chunk summary.  The median is a mergeable quantile
    sketch per user, so a user with very many readings is not one task.
    """
    times = accel.where(F.col("user").isNotNull() & F.col("timeStamp").isNotNull()).select(
        "user", F.col("timeStamp").alias("t")
    ).distinct()
    gaps = consecutive_gaps(times, "user", "t", chunk_ms)
    cadence = gaps.groupBy("user").agg(
        F.percentile_approx("gap", 0.5, accuracy).cast("double").alias("median_interval_ms")
    )
    # From phone times to the owner's devices: a device that many customers hold would
    # multiply its readings the other way round.
    owners = customers.where(F.col("email").isNotNull() & F.col("serialNumber").isNotNull()).select(
        F.col("email").alias("user"), "serialNumber"
    ).distinct()
    readings = steps.select("serialNumber", F.col("sensorReadingTime").alias("t")).distinct()
    paired = (
        times.join(owners, "user").join(readings, ["serialNumber", "t"], "left_semi")
        .select("user", "t").distinct().groupBy("user").agg(F.count(F.lit(1)).alias("paired_times"))
    )
    counts = accel.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("timeStamp").alias("distinct_times"),
    )
    return (
        counts.join(cadence, "user", "left")
        .join(paired, "user", "left")
        .select("user", "readings", "distinct_times", "median_interval_ms",
                F.coalesce("paired_times", F.lit(0)).alias("paired_times"))
    )


# Exact per-user intervals and counts the profile is judged against (DuckDB).
EXACT_READING_INTERVALS_SQL = """
SELECT user, t - lag(t) OVER (PARTITION BY user ORDER BY t) AS gap
FROM (SELECT DISTINCT user, timeStamp AS t FROM accelerometer_records
      WHERE user IS NOT NULL AND timeStamp IS NOT NULL)
"""

EXACT_READING_COUNTS_SQL = """
WITH owned AS (SELECT DISTINCT c.email AS user, s.sensorReadingTime AS t
               FROM (SELECT DISTINCT email, serialNumber FROM customer_records
                     WHERE email IS NOT NULL AND serialNumber IS NOT NULL) c
               JOIN step_trainer_records s ON c.serialNumber = s.serialNumber),
times AS (SELECT DISTINCT user, timeStamp AS t FROM accelerometer_records
          WHERE user IS NOT NULL AND timeStamp IS NOT NULL)
SELECT a.user, count(*) AS readings, count(DISTINCT a.timeStamp) AS distinct_times,
       (SELECT count(*) FROM times JOIN owned USING (user, t) WHERE times.user = a.user) AS paired_times
FROM accelerometer_records a WHERE a.user IS NOT NULL GROUP BY a.user
"""


def device_gap_report(
    customers: DataFrame, accel: DataFrame, steps: DataFrame, chunk_ms: int = 3_600_000
) -> DataFrame:
    """Per step-trainer serial number: readings, distinct reading times, the
    longest gap between consecutive reading times (NULL with fewer than
    two), and the days (date of the reading time, no zone) with a reading
    that no accelerometer reading of the serial's owners (emails holding it
    in customer records) matches at the same millisecond.

    Devices that record without a paired phone, or stop recording, show up
    here before they thin out the training table.
    """
    readings = steps.where(F.col("serialNumber").isNotNull() & F.col("sensorReadingTime").isNotNull())
    times = readings.select("serialNumber", F.col("sensorReadingTime").alias("t")).distinct()
    longest = consecutive_gaps(times, "serialNumber", "t", chunk_ms).groupBy("serialNumber").agg(
        F.max("gap").alias("longest_gap_ms")
    )
    owned = (
        customers.where(F.col("email").isNotNull() & F.col("serialNumber").isNotNull())
        .select(F.col("email").alias("user"), "serialNumber").distinct()
        .join(accel.select("user", F.col("timeStamp").alias("t")).distinct(), "user")
        .select("serialNumber", "t").distinct()
    )
    unpaired = (
        times.join(owned, ["serialNumber", "t"], "left_anti")
        .groupBy("serialNumber")
        .agg(F.count_distinct(epoch_ms_to_date("t")).alias("unpaired_days"))
    )
    counts = readings.groupBy("serialNumber").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("sensorReadingTime").alias("distinct_times")
    )
    return (
        counts.join(longest, "serialNumber", "left")
        .join(unpaired, "serialNumber", "left")
        .select("serialNumber", "readings", "distinct_times", "longest_gap_ms",
                F.coalesce("unpaired_days", F.lit(0)).alias("unpaired_days"))
    )


DEVICE_GAP_REPORT_SQL = """
WITH times AS (SELECT DISTINCT serialNumber, sensorReadingTime AS t FROM step_trainer_records
               WHERE serialNumber IS NOT NULL AND sensorReadingTime IS NOT NULL),
gaps AS (SELECT serialNumber, max(t - prev) AS longest_gap_ms
         FROM (SELECT *, lag(t) OVER (PARTITION BY serialNumber ORDER BY t) AS prev FROM times)
         GROUP BY serialNumber),
owned AS (SELECT DISTINCT c.serialNumber, a.timeStamp AS t
          FROM (SELECT DISTINCT email, serialNumber FROM customer_records
                WHERE email IS NOT NULL AND serialNumber IS NOT NULL) c
          JOIN accelerometer_records a ON a.user = c.email),
unpaired AS (SELECT serialNumber, count(DISTINCT CAST(make_timestamp(t * 1000) AS DATE)) AS unpaired_days
             FROM times WHERE NOT EXISTS (SELECT 1 FROM owned o
                                          WHERE o.serialNumber = times.serialNumber AND o.t = times.t)
             GROUP BY serialNumber)
SELECT s.serialNumber, count(*) AS readings, count(DISTINCT s.sensorReadingTime) AS distinct_times,
       any_value(g.longest_gap_ms) AS longest_gap_ms, coalesce(any_value(u.unpaired_days), 0) AS unpaired_days
FROM step_trainer_records s
LEFT JOIN gaps g ON g.serialNumber = s.serialNumber
LEFT JOIN unpaired u ON u.serialNumber = s.serialNumber
WHERE s.serialNumber IS NOT NULL AND s.sensorReadingTime IS NOT NULL
GROUP BY s.serialNumber
"""


def exercise_sessions(pairs: DataFrame, gap_ms: int = 60_000) -> DataFrame:
    """One row per exercise: the training pairs of one user and device with no
    more than ``gap_ms`` between one and the next.

    ``pairs`` holds the rows of ``owner_aware_training_pairs``.
    """
    time = epoch_millis_to_timestamp("timeStamp")
    x, y, z = (F.col(c).cast("double") for c in "xyz")
    acceleration = F.sqrt(x * x + y * y + z * z)
    # Rows exactly gap_ms apart still share a session window.
    session = F.session_window("time", f"{gap_ms} milliseconds")
    timed = pairs.select(
        "user", "serialNumber", time.alias("time"), "distanceFromObject", acceleration.alias("acceleration")
    )
    return timed.groupBy("user", "serialNumber", session.alias("session")).agg(
        F.min("time").alias("started_at"),
        F.max("time").alias("ended_at"),
        F.count(F.lit(1)).alias("pairs"),
        F.avg("acceleration").alias("avg_acceleration"),
        F.max("acceleration").alias("max_acceleration"),
        F.min("distanceFromObject").alias("min_distance"),
        F.max("distanceFromObject").alias("max_distance"),
        F.avg("distanceFromObject").alias("avg_distance"),
    ).drop("session")


def owner_pairing_rate_by_day(customers: DataFrame, accel: DataFrame, steps: DataFrame) -> DataFrame:
    """Per day, and per whether several customers hold the device: device
    readings, those taken at the same millisecond as a reading of an owner's
    phone, and their share.

    Phone readings are turned into the devices their user holds, so readings of
    a device held by many customers are not multiplied.
    """
    owners = customers.where("email IS NOT NULL AND serialNumber IS NOT NULL").select(
        F.col("email").alias("user"), "serialNumber"
    ).distinct()
    shared = owners.groupBy("serialNumber").count().where("count > 1").select("serialNumber", F.lit(True).alias("_shared"))
    met = accel.select("user", F.col("timeStamp").alias("sensorReadingTime")).distinct().join(owners, "user").select(
        "serialNumber", "sensorReadingTime", F.lit(True).alias("_paired")
    ).distinct()
    readings = steps.join(shared, "serialNumber", "left").join(met, ["serialNumber", "sensorReadingTime"], "left")
    counted = readings.groupBy(
        epoch_ms_to_date("sensorReadingTime").alias("day"), F.coalesce("_shared", F.lit(False)).alias("shared_serial")
    ).agg(F.count(F.lit(1)).alias("readings"), F.count("_paired").alias("paired_readings"))
    return counted.select("*", (F.col("paired_readings") / F.col("readings")).alias("pairing_rate"))


EXERCISE_SESSIONS_SQL = f"""
WITH p AS ({OWNER_AWARE_TRAINING_PAIRS_SQL}),
m AS (SELECT *, CASE WHEN timeStamp - lag(timeStamp) OVER w <= 60000 THEN 0 ELSE 1 END AS opens
      FROM p WINDOW w AS (PARTITION BY user, serialNumber ORDER BY timeStamp)),
s AS (SELECT *, sqrt(CAST(x AS DOUBLE) * x + CAST(y AS DOUBLE) * y + CAST(z AS DOUBLE) * z) AS a,
             sum(opens) OVER (PARTITION BY user, serialNumber ORDER BY timeStamp) AS session FROM m)
SELECT user, serialNumber, make_timestamp(min(timeStamp) * 1000) AS started_at,
       make_timestamp(max(timeStamp) * 1000) AS ended_at, count(*) AS pairs, avg(a) AS avg_acceleration,
       max(a) AS max_acceleration, min(distanceFromObject) AS min_distance, max(distanceFromObject) AS max_distance,
       avg(distanceFromObject) AS avg_distance
FROM s GROUP BY user, serialNumber, session
"""

OWNER_PAIRING_RATE_BY_DAY_SQL = """
WITH owners AS (SELECT DISTINCT serialNumber, email FROM customer_records
                WHERE serialNumber IS NOT NULL AND email IS NOT NULL),
r AS (SELECT s.*, (SELECT count(*) FROM owners o WHERE o.serialNumber = s.serialNumber) >= 2 AS shared_serial,
             EXISTS (SELECT 1 FROM owners o JOIN accelerometer_records a ON a.user = o.email
                     WHERE o.serialNumber = s.serialNumber AND a.timeStamp = s.sensorReadingTime) AS paired
      FROM step_trainer_records s)
SELECT CAST(make_timestamp(sensorReadingTime * 1000) AS DATE) AS day, shared_serial, count(*) AS readings,
       count(*) FILTER (WHERE paired) AS paired_readings,
       count(*) FILTER (WHERE paired) / count(*) AS pairing_rate
FROM r GROUP BY 1, 2
"""


def recover_skewed_readings(
    accel_trusted: DataFrame, step_trusted: DataFrame, curated: DataFrame, tolerance_ms: int = 50
) -> DataFrame:
    """Additional training pairs of device readings whose clock was slightly off.

    A device reading that no owner's phone reading meets exactly is paired with
    the owners' nearest phone readings within ``tolerance_ms``, all of them if
    several are equally near.  Times are joined by buckets wider than the
    tolerance and their neighbours, so the join is by equality.
    """
    width = 2 * tolerance_ms
    owners = curated.select(F.col("email").alias("user"), "serialNumber").distinct()
    phone = accel_trusted.distinct().join(owners, "user").withColumn("_bucket", F.floor(F.col("timeStamp") / width))
    around = [F.floor((F.col("sensorReadingTime") + shift) / width) for shift in (-tolerance_ms, tolerance_ms)]
    device = step_trusted.distinct().withColumn("_bucket", F.explode(F.array_distinct(F.array(*around))))
    distance = F.abs(F.col("timeStamp") - F.col("sensorReadingTime"))
    near = device.join(phone, ["serialNumber", "_bucket"]).where(distance <= tolerance_ms).withColumn("_distance", distance)
    reading = ["sensorReadingTime", "serialNumber", "distanceFromObject"]
    nearest = near.groupBy(*reading).agg(
        F.min("_distance").alias("_nearest"),
    ).where("_nearest > 0")
    return near.join(nearest, reading).where("_distance = _nearest").select(
        "user", "timeStamp", "x", "y", "z", *reading
    ).distinct()


RECOVER_SKEWED_READINGS_SQL = f"""
WITH owners AS (SELECT DISTINCT email, serialNumber FROM {_CURATED_DISTINCT_SQL}),
near AS (SELECT DISTINCT a.user, a.timeStamp, a.x, a.y, a.z, s.sensorReadingTime, s.serialNumber, s.distanceFromObject,
                abs(a.timeStamp - s.sensorReadingTime) AS distance
         FROM {_STEP_TRUSTED_SQL} s JOIN owners o ON o.serialNumber = s.serialNumber
         JOIN {_ACCEL_TRUSTED_SQL} a ON a.user = o.email
          AND a.timeStamp BETWEEN s.sensorReadingTime - 50 AND s.sensorReadingTime + 50),
best AS (SELECT *, min(distance) OVER (PARTITION BY sensorReadingTime, serialNumber) AS nearest FROM near)
SELECT user, timeStamp, x, y, z, sensorReadingTime, serialNumber, distanceFromObject
FROM best WHERE distance = nearest AND nearest > 0
"""


def fitting_serials(accel: DataFrame, steps: DataFrame) -> DataFrame:
    """(email, serialNumber, n_shared): serials with readings at half or more of the email's reading times.

    A serial that misses at most half of an email's times has a reading at one of
    any larger half.  The half that the fewest devices share is taken, so moments
    at which many people and devices record together propose no pairs; each
    proposed pair is then counted over all times.
    """
    times = accel.select(F.col("user").alias("email"), F.col("timeStamp").alias("time")).dropna().distinct()
    readings = steps.select("serialNumber", F.col("sensorReadingTime").alias("time")).dropna().distinct()
    crowds = readings.groupBy("time").agg(F.count("*").alias("devices"))
    crowded = times.join(crowds, "time", "left").select("email", "time", F.coalesce("devices", F.lit(0)).alias("devices"))
    # One row per email and number of devices, so the window stays small for any number of readings.
    by_email = Window.partitionBy("email")
    levels = crowded.groupBy("email", "devices").agg(F.count("*").alias("n")).select(
        "email", "devices",
        F.sum("n").over(by_email).alias("n_times"),
        (F.sum("n").over(by_email.orderBy("devices")) - F.col("n")).alias("fewer"),
    )
    halves = levels.where(2 * F.col("fewer") <= F.col("n_times")).groupBy("email").agg(
        F.max("devices").alias("most_devices"), F.first("n_times").alias("n_times")
    )
    proposed = (
        crowded.join(halves, "email").where((F.col("devices") > 0) & (F.col("devices") <= F.col("most_devices")))
        .join(readings, "time").select("email", "serialNumber", "n_times").distinct()
    )
    return (
        proposed.join(times, "email").join(readings, ["serialNumber", "time"])
        .groupBy("email", "serialNumber", "n_times").agg(F.count("*").alias("n_shared"))
        .where(2 * F.col("n_shared") >= F.col("n_times")).drop("n_times")
    )


def repair_customer_serials(customers: DataFrame, accel: DataFrame, steps: DataFrame) -> DataFrame:
    """Customer rows with the serial number of the device that recorded together with their phone.

    The landed number, kept as ``registered_serial``, stays where it fits the
    row's email (see ``fitting_serials``) or nothing does.  Otherwise the serial
    with the most shared times replaces it (ties: the smallest).  Repeated
    customer rows stay; repairing the result again changes nothing.
    """
    fits = fitting_serials(accel, steps)
    best = fits.groupBy("email").agg(F.min(F.struct(-F.col("n_shared"), "serialNumber"))["serialNumber"].alias("_best"))
    fitting = fits.select("email", "serialNumber", F.lit(True).alias("_fits"))
    repaired = F.when(F.col("_fits"), F.col("serialNumber")).otherwise(F.coalesce("_best", "serialNumber"))
    return customers.join(best, "email", "left").join(fitting, ["email", "serialNumber"], "left").select(
        *[repaired.alias(c) if c == "serialNumber" else c for c in CUSTOMER_COLUMNS],
        F.col("serialNumber").alias("registered_serial"),
    )


REPAIR_CUSTOMER_SERIALS_SQL = """
WITH times AS (SELECT DISTINCT user AS email, timeStamp AS t FROM accelerometer_records WHERE timeStamp IS NOT NULL),
readings AS (SELECT DISTINCT serialNumber, sensorReadingTime AS t FROM step_trainer_records WHERE serialNumber IS NOT NULL),
totals AS (SELECT email, count(*) AS n FROM times GROUP BY email),
fits AS (SELECT email, serialNumber, count(*) AS shared
         FROM times JOIN readings USING (t) JOIN totals USING (email)
         GROUP BY email, serialNumber, n HAVING 2 * count(*) >= n),
best AS (SELECT email, first(serialNumber ORDER BY shared DESC, serialNumber) AS serial FROM fits GROUP BY email)
SELECT c.customerName, c.email, c.phone, c.birthday,
       CASE WHEN f.email IS NULL AND b.email IS NOT NULL THEN b.serial ELSE c.serialNumber END AS serialNumber,
       c.registrationDate, c.lastUpdateDate, c.shareWithResearchAsOfDate, c.shareWithPublicAsOfDate,
       c.shareWithFriendsAsOfDate, c.serialNumber AS registered_serial
FROM customer_records c LEFT JOIN best b ON c.email = b.email
LEFT JOIN fits f ON c.email = f.email AND c.serialNumber = f.serialNumber
"""
