"""Health monitoring for fleets of diesel engines, on Apache Spark."""

from crankwatch.session import build_session
from crankwatch.settings import DEFAULT_SPECS, SENSORS, SensorSpec, Thresholds

__all__ = ["DEFAULT_SPECS", "SENSORS", "SensorSpec", "Thresholds", "build_session"]
