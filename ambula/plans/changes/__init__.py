"""Jobs that process the change data capture (CDC) feed from other clients. ``sql/`` defines expected test results."""
