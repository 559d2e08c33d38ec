"""Data quality: constraint checks, and audits of rows that pass the constraints but distort reports."""
