"""Storage for intermediate results and atomically published outputs."""
