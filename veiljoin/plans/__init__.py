"""End-to-end pipelines that combine sources, operators and stored tables."""
