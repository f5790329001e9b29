"""Data sources and storage: CSV releases, file archives, tables and shared folders."""
