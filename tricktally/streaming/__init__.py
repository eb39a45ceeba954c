"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Logs and results can arrive months late and must still be processed, so no watermark can bound the state. Instead of
holding it in executor memory indefinitely, the jobs persist it in ``StoredTable``s and read only the keys in each batch.
The batch ID is used as the step number in every table, so replaying a batch after a crash is idempotent.
"""
