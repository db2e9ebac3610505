"""Data quality jobs that profile the input and detect issues that would silently distort the features."""

from earlyrisk.quality.audits import (
    filter_funnel,
    key_integrity_audit,
    unlisted_levels_audit,
)
from earlyrisk.quality.profiles import (
    combined_schema_info,
    missing_summary,
    table_summary,
)

__all__ = [
    "combined_schema_info",
    "filter_funnel",
    "key_integrity_audit",
    "missing_summary",
    "table_summary",
    "unlisted_levels_audit",
]
