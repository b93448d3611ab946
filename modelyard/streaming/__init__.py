"""Structured Streaming jobs: each micro-batch reuses the batch operators inside
``foreachBatch`` and writes idempotently per epoch, so a restart from the
checkpoint neither loses nor repeats rows."""
