"""Short lesson summaries for parents, generated by a caller-supplied language model."""
