"""Table-level operators: cleansing, keys, joins, quality checks, sketches and sinks."""
