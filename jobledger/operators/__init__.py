"""Batch operators over the ledger; each takes and returns DataFrames."""
