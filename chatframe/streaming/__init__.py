"""Structured Streaming jobs over the webhook log.

Each micro-batch is handled in ``foreachBatch`` and stored as a batch of its
own, so one retried after a restart takes the place of its first attempt and
never duplicates it.
State that must outlive a batch (seen update ids, pending commands, open
sessions, the current snapshot) is kept in the same way next to the output,
below the query's checkpoint folder.
"""
