"""Reading tables and landed files."""
