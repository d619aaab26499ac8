"""Audit full snapshots of a registry for records that are silently modified or deleted."""

__version__ = "0.1.0"
