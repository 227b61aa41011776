"""Column-expression helpers shared across jobs."""
