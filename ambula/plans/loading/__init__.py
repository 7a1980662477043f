"""Ingestion of another practice's JSON Lines dump, where each record targets one of the schema's fifteen tables."""
