"""Column-level building blocks: exact decimal ratios, calendar arithmetic, code maps."""
