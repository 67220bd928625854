"""I/O for delivered files, stored tables, scratch space and the audit log."""
