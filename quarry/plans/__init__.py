"""Path-to-path jobs and named queries built from the operators."""
