"""Structured Streaming jobs for the message feed and landed files.

Lines can arrive months late and messages can be redelivered at any time, and counts must stay
correct in both cases. A watermark would drop this data, and without one Spark's state stores would
grow without bound, so the jobs do not use them. Instead, each micro-batch is deduplicated and
aggregated independently, then merged with persisted tables of seen keys and running totals, which
are compacted periodically.
"""
