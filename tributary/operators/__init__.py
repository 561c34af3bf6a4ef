"""operators of tributary."""
