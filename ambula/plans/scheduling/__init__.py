"""Scheduling conflict detection and prevention. ``sql/`` holds the reference queries used by the tests."""
