"""Readers and writers: feed tables, the raw archive, keyed stores and JSON messages."""
