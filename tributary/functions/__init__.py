"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from tributary.functions.time import (
    calendar_parts,
    epoch_millis_to_timestamp,
    epoch_ms_to_date,
    epoch_ms_to_second,
)
