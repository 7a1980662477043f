"""Read-only reports. Each file in ``sql/`` is the reference query used to test the report of the same name."""
