"""Turn cluster telemetry into training tables and predict each container's CPU and memory use."""

import sys

from pyspark import cloudpickle

from loadcast.session import build_session
from loadcast.sources.job_database import JobDatabase
from loadcast.sources.metric_store import MetricStore
from loadcast.sources.settings import Sources
from loadcast.time_range import TimeRange

__all__ = ["JobDatabase", "MetricStore", "Sources", "TimeRange", "build_session"]

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
