"""Structured Streaming jobs that process all available input, write the result and stop.

Each job keeps its checkpoint next to its output, so it can be rerun on any schedule and after any
failure without losing or duplicating rows.
"""
