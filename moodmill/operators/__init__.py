"""DataFrame operators for parsing, training, scoring and reporting."""
