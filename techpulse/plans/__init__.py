"""Whole jobs over a data folder: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the stored tables as ``<name>.parquet``: ``repo_events``
(raw API events), ``activity_messages`` (the keyed message log),
``landed_events`` (saved flat events), ``window_updates`` (the update log of
the streaming metrics job), ``timeline_entries`` (stored snapshots) and
``term_lists`` (named vocabularies).
"""
