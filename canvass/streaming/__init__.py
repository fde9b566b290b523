"""Structured Streaming versions of the open, payment and report feeds.

Every stream reads files as they arrive, keeps its progress and state in a
checkpoint under the shared work folder, and writes through ``foreachBatch``
into folders named by batch id, so a batch re-run after a failure replaces
its own output instead of adding to it.
"""
