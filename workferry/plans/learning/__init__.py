"""Models that infer missing import values from the rest of the tracker's data."""
