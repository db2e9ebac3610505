"""Streaming jobs that incrementally update tables from clicks and submissions.

Each job is a class. Construct it with its input streams and a dedicated store, then
call ``catch_up()`` from a scheduler or ``start()`` to run it continuously.
``result()`` reads its output table at any time.
"""

from earlyrisk.streaming.activity import CourseDailyActivity
from earlyrisk.streaming.base import StreamJob, read_stream
from earlyrisk.streaming.calendars import ActivityBeforeSubmission, StudySpells
from earlyrisk.streaming.features import (
    AssessmentFeatures,
    EngagementFeatures,
    FailureAlerts,
)
from earlyrisk.streaming.risk import RiskScores

__all__ = [
    "ActivityBeforeSubmission",
    "AssessmentFeatures",
    "CourseDailyActivity",
    "EngagementFeatures",
    "FailureAlerts",
    "RiskScores",
    "StreamJob",
    "StudySpells",
    "read_stream",
]
