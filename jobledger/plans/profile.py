"""Default parameters of the standard deployment profile."""

from datetime import datetime, timezone

# Reference time of sweeps and ledger updates (the ledger's "now").
AS_OF = datetime(2024, 3, 29, tzinfo=timezone.utc)
# Object-store bucket for manifests and scratch space.
BUCKET = "ledger-etl-store"
# Environment name passed to launched containers.
ENVIRONMENT = "prod-east"
# Owner tag of the cluster tasks this scheduler starts.
TASK_OWNER = "job-scheduler"
# A running job is stale after this many hours since submission.
STALE_HOURS = 12
# An upload is stuck after this many minutes, and resent at most this many times.
STUCK_MINUTES = 30
MAX_RETRIES = 10
# Launch attempts before a job is failed.
MAX_LAUNCH_ATTEMPTS = 2
# Depth of the upload queue that resends must not overflow.
QUEUE_DEPTH = 100
# Default page size of job listings.
PAGE_SIZE = 100
