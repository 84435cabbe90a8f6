"""DataFrame operators: schema alignment, partition selection, key matching, profiling."""
