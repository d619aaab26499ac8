"""Restartable batch jobs that persist their state in a store directory."""
