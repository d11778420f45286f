"""DataFrame transformations shared across jobs.

All of them assume the data may be skewed, with a single key holding a large share of the rows.
"""
