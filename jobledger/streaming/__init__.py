"""Structured Streaming forms of the ledger jobs.

Every stream writes its output per micro-batch under ``<out>/<table>/batch_id=<n>``
with ``foreachBatch``.  A batch that is re-run after a restart overwrites its own
folder, so delivery is at least once while the written tables hold every batch
exactly once.  Readers combine the batch folders (``read_batches``) and, for
update-mode streams, keep the newest row per key.
"""
