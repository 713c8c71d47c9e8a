"""Column functions for splitting text into lines, tokens and fields, built from Spark expressions."""
