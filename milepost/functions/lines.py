"""Parsing and validation of the feed's line format: eight comma-separated 32-bit integers.

Spark's CSV reader is too permissive. It accepts quoted, padded and empty fields and skips blank
lines, all of which indicate a corrupt feed, so lines are read as text and validated here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.schema import REPORT_FIELDS

OK = "ok"
WRONG_ARITY = "wrong_arity"
BAD_INTEGER = "bad_integer"

# Trailing commas are ignored. Possessive quantifiers keep matching linear on long malformed lines.
_EIGHT_INTEGERS_PATTERN = r"\A(?:[+-]?+[0-9]++,){7}[+-]?+[0-9]++,*+\z"
_EIGHT_FIELDS_PATTERN = r"\A(?:[^,]*+,){7}[^,]++,*+\z"


def parse_line_fields(line: Column) -> Column:
    """Parse a line into a struct of eight integers. A malformed line yields at least one null."""
    parts = F.split(
        F.when(line.rlike(_EIGHT_INTEGERS_PATTERN), line), ",", len(REPORT_FIELDS) + 1
    )
    return F.struct(
        *(
            F.get(parts, i).try_cast("int").alias(name)
            for i, name in enumerate(REPORT_FIELDS)
        )
    )


def malformed_reason(line: Column) -> Column:
    """Return the error code for a malformed line."""
    return F.when(line.rlike(_EIGHT_FIELDS_PATTERN), BAD_INTEGER).otherwise(WRONG_ARITY)
