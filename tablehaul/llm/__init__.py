"""Prepare text for training language models: filter, deduplicate, score, tokenize, pack and shard it."""
