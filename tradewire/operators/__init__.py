"""DataFrame-in, DataFrame-out steps: decoding, normalization, sink projections, writers."""
