"""Column expressions: no joins, no actions, no Python on the executors."""
