"""Full-table transfers: publishing, CSV exchange and extraction from a server. ``sql/`` defines expected test results."""
