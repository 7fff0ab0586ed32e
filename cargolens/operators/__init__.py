"""DataFrame operators: quantiles, outlier filters, deduplication, profiling, splits."""
