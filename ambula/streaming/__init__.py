"""Structured Streaming jobs over the inbox.

Each job processes the available messages and returns its table, or runs until stopped if its
:class:`~ambula.streaming.runtime.Pace` has a trigger interval. Restarting with the same ``output`` resumes the job.

Messages may arrive or be redelivered arbitrarily late and must not be dropped for lateness. No watermark could safely
evict state, so streams keep their state in the tables they commit rather than in a state store. ``sql/`` defines the
expected final results for the tests.
"""
