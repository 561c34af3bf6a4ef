"""streaming of tributary."""
