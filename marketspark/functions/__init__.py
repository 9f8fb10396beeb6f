"""Column expressions shared by the operators: numbers, time buckets, text."""
