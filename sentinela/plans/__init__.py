"""End-to-end queries built from the operators, and jobs over stored tables."""
