"""Table sources: declared schemas, batch and stream loaders, file tables."""
