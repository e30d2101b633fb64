"""End-to-end jobs that load landed files through the lake into the warehouse and maintain its tables."""
