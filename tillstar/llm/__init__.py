"""Operators that prepare text for training language models: duplicates, packing, sharding, filters and scores."""
