"""Table readers with declared schemas, CSV folder scans and writers."""
