"""I/O for source tables, stored indexes, checkpoints, request files and the search service."""
