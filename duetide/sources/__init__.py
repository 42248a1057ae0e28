"""I/O for source tables, scratch space and published outputs."""
