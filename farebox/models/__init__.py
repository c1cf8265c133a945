"""farebox.models."""
