"""Reading the customer tables and writing job outputs."""
