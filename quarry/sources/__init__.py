"""Reading raw tables and files, and writing job outputs."""
