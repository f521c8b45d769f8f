"""Shared utilities for corpus operators: text batching, skewed groups and connected components."""
