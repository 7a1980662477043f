"""Readers and writers for table snapshots, the versioned store, the inbox, CSV and JDBC."""
