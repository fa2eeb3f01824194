"""Slow, row-by-row reference implementations of every job that share no code with the library.

Each function is named after its job, takes the input tables as lists of dicts, and returns rows.
"""

from tests.model import commerce, platform, reports, sync

# Output columns, by job, whose values may differ from the reference implementation.
NONDETERMINISTIC_COLUMNS = {
    "sync_first_load": ["target_id"],
    "stream_sync_purchases": ["target_id"],
}


def get_reference_model(job_name):
    candidates = (
        getattr(module, job_name, None)
        for module in (commerce, platform, sync, reports)
    )
    return next(filter(None, candidates), None)
