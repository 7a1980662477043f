"""Skew-resistant DataFrame operators that Spark lacks, designed so that no hot key is concentrated in one task."""
