"""Storage for job outputs, intermediate tables and progress tracking."""
