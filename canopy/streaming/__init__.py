"""Structured Streaming jobs: running park counts, first-seen parks, weekly borough counts
and continuous ingest of delivered files.

Every job keeps its progress in a checkpoint folder (source offsets, processed files and
aggregation state), so a restart resumes where it stopped. Results are merged into tables
by ``foreachBatch`` functions that are idempotent per micro-batch: a batch replayed after
a failure rewrites the same rows instead of adding them twice.
"""
