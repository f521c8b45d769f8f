"""Streaming telemetry jobs.

If `Sources.feed_dir` is set, a job ingests the files added since its last run with the same
`output_dir`. Otherwise it replays the exports in arrival order, split into `deliveries` parts.
In both cases it stops when no input remains and returns the contents of its output table.
"""
