"""Column expressions: digests, labels, and the steps of the blinded exchange."""
