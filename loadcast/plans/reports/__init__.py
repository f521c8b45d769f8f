"""Reports on cluster usage and telemetry data quality."""
