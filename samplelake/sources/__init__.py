"""I/O for archive tables, the file store, text exports, dumps, databases and HTTP."""
