"""Predefined queries over a folder of registry tables.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Stateful queries start
from a new store in the session's shared folder. To persist state across runs, call the underlying
job in `snapwatch.plans` or `snapwatch.streaming` with your own path.
"""
