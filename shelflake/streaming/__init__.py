"""Streaming jobs. Each takes `(spark, source_dir, output_dir=None)` and returns the table it maintains.

A job processes all new files and then stops. Rerunning it with the same `output_dir` resumes from its
checkpoint. Responses can arrive up to a month late and must not be dropped, so no job relies on a watermark.
All writes are idempotent, which gives effectively exactly-once results when Spark replays a micro-batch
after a restart.
"""
