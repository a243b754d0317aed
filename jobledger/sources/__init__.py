"""Typed scans of the ledger and its raw inputs, and manifest storage."""
