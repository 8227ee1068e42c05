"""Table storage: shared directories, scratch space and the persisted index."""
