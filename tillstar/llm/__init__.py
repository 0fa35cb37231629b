"""Preparation of language-model training data: archives, filters,
deduplication, language labels, chat repair and sequence packing."""
