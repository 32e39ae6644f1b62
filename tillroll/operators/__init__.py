"""DataFrame operators: each takes and returns a lazy DataFrame."""
