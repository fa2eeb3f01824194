"""Structured Streaming jobs for the sync and its auxiliary tables.

Rows may arrive arbitrarily late, so watermarks cannot be used to evict state. Unbounded state is
kept in the store's tables instead. Table writes are idempotent, so a batch retried after a failure
is never applied twice.
"""
