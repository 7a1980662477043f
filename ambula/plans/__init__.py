"""The batch jobs. Each is a function of a session and a source that returns a DataFrame.

A report's ``source`` is a location, ``catalog:<database>``, or a mapping from table names to DataFrames. A job that
writes also takes an ``output`` location, commits there, and returns what it committed.
"""
