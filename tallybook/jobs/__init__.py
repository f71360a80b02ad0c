"""Jobs that compose operators and write their results to a caller-specified location."""
