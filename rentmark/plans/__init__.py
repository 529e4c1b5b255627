"""End-to-end batch jobs. Each takes an input and writes its tables to an output directory."""
