"""Streaming ingestion, monitors and incremental table maintenance.

- ``ingest``: append streams to bronze with checkpoints, archive payloads as text, publish messages.
- ``monitors``: ingest rate, player load windows, live separation and play-close features.
- ``incremental``: merge bronze batches into silver by key and refresh touched games downstream.
"""
