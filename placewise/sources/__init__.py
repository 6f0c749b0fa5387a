"""Typed scans of the raw tables and the sinks the jobs write to."""
