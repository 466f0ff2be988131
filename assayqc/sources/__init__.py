"""Reading and writing the laboratory tables."""
