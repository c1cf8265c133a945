"""farebox.sources."""
