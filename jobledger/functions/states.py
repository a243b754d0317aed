"""The job state vocabulary and the rules attached to each state.

A job's state is never stored on the job; it is read from the append-only state log.
These constants and expressions are the single place where the state rules live.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eleven job states, as stored (upper snake case).
STATES = (
    "UPLOADING", "AVAILABLE", "SUBMITTED", "SENT", "PENDING", "RUNNING",
    "NOT_PROCESSING", "SUCCEEDED", "FAILED", "LOST", "CANCELLED",
)

# State sets behind the per-state flags.
RETRYABLE = ("UPLOADING",)
IN_MOTION = ("SUBMITTED", "SENT", "PENDING", "RUNNING")
TERMINAL = ("NOT_PROCESSING", "SUCCEEDED", "FAILED", "LOST")
NEEDS_TASK_ID = ("SENT", "PENDING", "RUNNING")
SUCCESS = ("NOT_PROCESSING", "SUCCEEDED")
NOTIFY = ("NOT_PROCESSING", "SUCCEEDED", "FAILED")
# The backfill completion rule also treats CANCELLED as final.
FINAL_FOR_BACKFILL = TERMINAL + ("CANCELLED",)

# Package state pushed to the package service on every state event.
PUSHED_PACKAGE_STATE = {
    "UPLOADING": "UNAVAILABLE",
    "AVAILABLE": "PROCESSING",
    "SUBMITTED": "PROCESSING",
    "SENT": "PROCESSING",
    "PENDING": "PROCESSING",
    "RUNNING": "PROCESSING",
    "NOT_PROCESSING": "UPLOADED",
    "SUCCEEDED": "READY",
    "FAILED": "PROCESSING_FAILED",
    "LOST": "PROCESSING_FAILED",
    "CANCELLED": "DELETING",
}

# Package state inferred on request from a package's latest job; others are UNAVAILABLE.
INFERRED_PACKAGE_STATE = {
    "NOT_PROCESSING": "UPLOADED",
    "SUCCEEDED": "READY",
    "FAILED": "PROCESSING_FAILED",
    "LOST": "PROCESSING_FAILED",
}
INFERRED_DEFAULT = "UNAVAILABLE"


def _lookup(state: Column, mapping: dict[str, str], default: str | None = None) -> Column:
    expr = None
    for key, value in mapping.items():
        expr = F.when(state == key, value) if expr is None else expr.when(state == key, value)
    return expr.otherwise(F.lit(default))


def pushed_package_state(state: Column) -> Column:
    return _lookup(state, PUSHED_PACKAGE_STATE)


def inferred_package_state(state: Column) -> Column:
    return _lookup(state, INFERRED_PACKAGE_STATE, INFERRED_DEFAULT)


def is_in(state: Column, names: tuple[str, ...]) -> Column:
    """Exact membership that is false, never null, for a null state."""
    return F.coalesce(state.isin(*names), F.lit(False))


def state_flags(state: Column) -> list[Column]:
    """Every per-state flag, named as in the classified state table."""
    return [
        is_in(state, RETRYABLE).alias("retryable"),
        is_in(state, IN_MOTION).alias("in_motion"),
        is_in(state, TERMINAL).alias("terminal"),
        is_in(state, NEEDS_TASK_ID).alias("needs_task_id"),
        is_in(state, SUCCESS).alias("success"),
        is_in(state, NOTIFY).alias("notify"),
        pushed_package_state(state).alias("pushed_package_state"),
        inferred_package_state(state).alias("inferred_package_state"),
    ]


def latest_key(sent_at: str = "sent_at", created_at: str = "created_at", id_col: str = "id",
               *payload: str) -> Column:
    """Sort key of a state row: event time, then arrival time, then id.

    ``max`` of this struct picks the current state of a job: the latest event wins
    whatever the arrival order, a tie on event time goes to the later arrival and a
    remaining tie to the greater id.  Extra columns ride along in the struct.
    """
    return F.struct(F.col(sent_at).alias("sent_at"), F.col(created_at).alias("created_at"),
                    F.col(id_col).alias("id"), *[F.col(c) for c in payload])
