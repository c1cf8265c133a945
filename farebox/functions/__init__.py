"""farebox.functions."""
