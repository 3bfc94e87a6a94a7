"""Whole jobs composed from the operators: runs, collection, processing, scoring, upkeep."""
