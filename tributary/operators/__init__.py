"""DataFrame -> DataFrame transformations.

Modules: ``star`` (play facts and dimensions), ``plays`` (play extract and
keyed-table rows), ``zones`` (consent-filtered sensor zones), ``dedup``
(event deduplication and one-row-per-key selection), ``activity``
(listening reports and sessions), ``profiling`` (landing-data profiles),
``quality`` (load checks), ``approx`` (sketch estimates), ``identity``
(customer identity clusters), ``model`` (step-distance regression) and
``row_filter`` (filters with a caller's Python predicate).
"""
