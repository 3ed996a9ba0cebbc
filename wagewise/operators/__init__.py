"""DataFrame-to-DataFrame operators: cleaning, hierarchy joins, aggregates, ranking, profiling, checks."""
