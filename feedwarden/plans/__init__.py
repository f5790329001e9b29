"""End-to-end jobs that read releases, run the operators, and publish tables and reports."""
