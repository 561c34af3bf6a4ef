"""plans of tributary."""
