"""DataFrame operators over the rental tables.

Operators are pure functions: they take DataFrames and parameters and return
DataFrames.  They never read the clock, create a session or collect table data
to the driver; ``as_of`` moments and ranges are explicit arguments.
"""
