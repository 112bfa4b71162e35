"""Spark jobs for the quarterly accounts that health-plan operators file with their regulator."""

__version__ = "0.1.0"
