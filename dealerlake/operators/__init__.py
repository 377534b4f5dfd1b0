"""Table-level operators: keyed dedup, lookups, merges, profiling, validation, payload batching, delivery."""
