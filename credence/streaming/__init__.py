"""Structured Streaming jobs: restartable, checkpointed versions of the batch jobs.

Each job reads a folder of files with a fixed schema, keeps what it must
remember (ids already seen, running totals) in Spark's state store, and writes
to a sink of its own through a checkpoint, so stopping and restarting loses no
input and writes nothing twice.
"""
