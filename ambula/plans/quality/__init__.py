"""Data quality checks for the stored tables. ``sql/`` contains the reference queries used by the tests."""
