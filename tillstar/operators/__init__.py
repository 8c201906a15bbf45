"""Generic DataFrame operators: dedupe, dense keys, dimensions and key lookups."""
