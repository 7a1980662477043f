"""Spark jobs for outpatient care data: reports, schedule conflicts, data quality and validated changes."""

__version__ = "0.1.0"
