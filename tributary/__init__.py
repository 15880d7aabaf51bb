"""tributary: listening-log and sensor-feed analytics tables on Spark.

The library turns raw event logs (a music service's listening log and song
catalog) and sensor feeds (customers of a balance-training product with
accelerometer and step-trainer readings) into analytics tables:

* ``sources``   - typed reads of CSV and JSON-lines landing folders.
* ``sinks``     - quoted CSV extracts, JSON zones, keyed lookup tables,
                  append / truncate-insert loads into catalog tables.
* ``functions`` - column expressions: epoch times, calendar parts,
                  surrogate keys, schema conformance.
* ``operators`` - DataFrame -> DataFrame transformations: star schema,
                  consent zones, deduplication, activity reports, checks.
* ``plans``     - end-to-end jobs composing the operators with real I/O.
* ``streaming`` - Structured Streaming forms of the incremental loads.
* ``jobs``      - one function per named query, taking (spark, tables_dir).

Every operator is expressed with the DataFrame API so Catalyst can prune
columns, push filters into the Parquet scan and plan the exchanges.
"""

__version__ = "0.1.0"
