"""Structured Streaming jobs: archive, parse, enrich, deduplicate, signal and roll up.

Every job reads a feed stream (``sources.read_feed_files`` or ``sources.read_kafka``),
keeps one checkpoint location per query, and writes through sinks that are
idempotent per micro-batch (epoch), so a restart from the checkpoint neither loses
nor double-counts records.
"""
