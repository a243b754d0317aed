"""jobledger: table-at-a-time analytics over an ETL job ledger, built on PySpark.

The ledger is four tables (jobs, job_state, payloads, organization_quota) plus the
raw inputs that feed it (task status messages, cluster task snapshots, launch
attempts, change batches and service logs).  Every operator takes DataFrames and
returns DataFrames; side effects of a scheduling service (launching a task, pushing
a package state, stopping an orphan) are returned as tables of actions instead.

Layout:

* ``sources``   typed scans of the ledger and raw inputs, manifest storage
* ``functions`` column expressions shared by the operators (state rules, ids,
                payload JSON, cursors, distributed ranking)
* ``operators`` the batch operators: views, scheduling, packages, events,
                launches, ledger updates, watchdog checks, alarms and audits
* ``streaming`` Structured Streaming forms of the status pipeline and checks
* ``plans``     ready-to-run jobs that read a ledger folder and call the operators
"""

__all__ = ["session"]
