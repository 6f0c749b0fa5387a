"""Structured Streaming jobs over the raw tables read as streams of files.

Every job keeps its progress and state in a checkpoint folder under the
shared output root, so a stopped job resumes where it left off.  Outputs are
either Spark's exactly-once file sinks or logs written per micro-batch with
the batch id, read back so that a replayed batch counts once.
"""
