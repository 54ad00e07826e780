"""DataFrame-in, DataFrame-out operators of the credibility service."""
