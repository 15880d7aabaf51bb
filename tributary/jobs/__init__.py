"""Named queries: each function takes ``(spark, tables_dir)`` and returns a
DataFrame computed from the landed tables ``<tables_dir>/<name>.parquet``.

Modules group the queries by subject: ``star`` (play facts and
dimensions), ``warehouse`` (catalog loads and load checks), ``keyed``
(lookup-keyed play tables and lookups), ``zones`` (consent-filtered sensor
zones and landing profiles), ``activity`` (listening reports and log
profiles) and ``estimates`` (sketches, identity clusters, the model).
"""
