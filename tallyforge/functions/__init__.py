"""Column expressions: everything here works on one row at a time and starts no job."""
