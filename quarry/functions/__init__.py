"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from quarry.functions.keys import seeded_hash, usable_number
from quarry.functions.text import (
    WELL_FORMED_MONTH,
    WHOLE_STOREY_RANGE,
    matches_whole,
    normal_form,
    spaced_form,
    value_shape,
    well_formed_month,
    zfill,
)

__all__ = [
    "WELL_FORMED_MONTH",
    "WHOLE_STOREY_RANGE",
    "matches_whole",
    "normal_form",
    "seeded_hash",
    "spaced_form",
    "usable_number",
    "value_shape",
    "well_formed_month",
    "zfill",
]
