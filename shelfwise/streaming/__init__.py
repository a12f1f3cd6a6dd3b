"""Structured Streaming versions of the incremental jobs.

Every sink here is a *batch log*: each micro-batch writes its output to
``{target}/batch_id={n}``, replacing that folder if the batch is retried, so
a restart never duplicates output. Readers compact the log (newest value per
key), which is what the ``published_*`` functions return.
"""
