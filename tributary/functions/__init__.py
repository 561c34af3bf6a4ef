"""functions of tributary."""
