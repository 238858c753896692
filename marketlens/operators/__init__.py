"""DataFrame kernels the reports are composed of."""
