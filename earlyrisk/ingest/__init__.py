"""Jobs that ingest delivered CSV files into typed tables."""

from earlyrisk.ingest.discovery import csv_catalog_load, csv_infer_types
from earlyrisk.ingest.folder import csv_delivery_check, csv_folder_to_features
from earlyrisk.ingest.loading import (
    csv_enrolment_upsert,
    csv_ingest_activity,
    csv_read_enrolments,
)
from earlyrisk.ingest.scoring import score_csv_exports

__all__ = [
    "csv_catalog_load",
    "csv_delivery_check",
    "csv_enrolment_upsert",
    "csv_folder_to_features",
    "csv_infer_types",
    "csv_ingest_activity",
    "csv_read_enrolments",
    "score_csv_exports",
]
