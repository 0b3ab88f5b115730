"""The continuous jobs: ingest (raw events to deduplicated flat events) and
metrics (flat events to watermarked window counts, an update log and a
timeline). Both are checkpointed Structured Streaming queries built from the
same transforms as the batch jobs."""
