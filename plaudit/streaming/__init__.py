"""Structured Streaming jobs: ingest, vote state, running counts and scoring.

Every job keeps its progress (and any de-duplication or aggregation state)
in a checkpoint folder, so it can be stopped and restarted without losing or
repeating rows.  Sinks are either Spark's exactly-once file sink or a
``foreachBatch`` write that is idempotent per batch.
"""

# Landed files that one micro-batch takes on.  Each batch plans its jobs and saves its state anew,
# so a backlog of small files is read many files at a time.
MOST_FILES_AT_ONCE = 1_000
