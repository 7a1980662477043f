"""Batch jobs that validate and apply change requests.

Each job processes a batch as if its requests were applied serially in ``seq`` order, each atomically, and commits the
changed tables, rejected requests and audit rows as one version. ``sql/`` defines the expected results for the tests.
"""
