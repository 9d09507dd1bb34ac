"""DataFrame operators: cleaning, enrichment, quality rules, profiling and reports."""
