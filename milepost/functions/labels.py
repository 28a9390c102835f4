"""Column expressions for manually entered labels with inconsistent case and padding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operator findings that confirm a stop was a real incident.
INCIDENT_FINDINGS = ("crash", "breakdown")


def normalize_label(label: Column | str) -> Column:
    """Lowercase the label and trim leading and trailing spaces."""
    return F.lower(F.trim(label))


def is_confirmed_incident(finding: Column | str) -> Column:
    """Return whether the finding confirms an incident, or null if the finding is null."""
    return normalize_label(finding).isin(*INCIDENT_FINDINGS)
