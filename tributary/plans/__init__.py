"""End-to-end jobs: files in, tables out.

Each plan is a plain function composing sources, operators and sinks; the
order of its steps is the order of its statements, so no task graph or
scheduler is involved.  Plans write under folders passed to them and
register their tables in a catalog database of their own.
"""
