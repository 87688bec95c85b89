"""DataFrame-to-DataFrame transformations that modify neither stored indexes nor saved sync state."""
