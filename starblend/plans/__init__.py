"""Jobs that compose the operators and store their results."""
