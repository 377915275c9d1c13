"""Structured Streaming versions of the loads and aggregates.

Every query keeps its progress in a checkpoint folder and writes through a
sink that is idempotent per micro-batch (the built-in file sink, or
``foreachBatch`` writing a folder named after the batch id and overwriting
it on replay), so a restart after a stop neither loses nor repeats rows.
"""
