"""I/O for study folders, reader downloads and stored tables."""
