"""farebox.operators."""
