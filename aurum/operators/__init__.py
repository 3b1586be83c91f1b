"""DataFrame-in, DataFrame-out operators of the golden-record jobs."""
