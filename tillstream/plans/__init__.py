"""Query plan helpers that distribute hot keys and global sorts across multiple tasks."""
