"""Structured Streaming jobs that update reports and predictions incrementally.

None of the jobs use a watermark, so late rows are never dropped. Each job checkpoints inside its
output folder and keeps exactly-once semantics when restarted with the same folder.
"""
