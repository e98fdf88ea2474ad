"""Default values for job parameters.

The timestamps are fixed so that library calls are reproducible. The CLI does not use them: it
requires the host, the export time and the cutoff, and defaults the other timestamps to the
current time.
"""

from datetime import UTC, datetime

HOST = "https://registry.example"

# When the export was taken, and when the changes that followed it were collected.
EXPORTED_AT = datetime(2025, 7, 1, tzinfo=UTC)
REFRESHED_AT = datetime(2025, 8, 1, tzinfo=UTC)

# Predictors train on runs that started before this cutoff and score the remaining runs.
TRAINING_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)

# The metric used to compare runs; higher is better.
SCORE_METRIC = "val_score"
