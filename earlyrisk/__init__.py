"""Early prediction of course failure with Spark.

The library aggregates enrolment, assessment and click records into one feature
row per enrolment, using only data available early in the course. The resulting
feature table is used to report on, model and monitor failure risk.
"""

from earlyrisk.settings import ForestSettings, Settings
from earlyrisk.sources.catalog import Catalog
from earlyrisk.sources.store import TableStore

__all__ = ["Catalog", "ForestSettings", "Settings", "TableStore"]
