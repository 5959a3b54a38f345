"""Structured Streaming versions of the incremental jobs.

Sources are folders where raw files land; each job reads them with
``readStream`` (new files only, progress recorded in a checkpoint) and
writes idempotently, so a restart after a stop neither loses nor repeats
input.  See ``jobs`` for the individual jobs and ``changelog`` for the keyed
tables they maintain.
"""
