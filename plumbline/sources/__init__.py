"""I/O for source files, stored tables, the incident log and model clients."""
