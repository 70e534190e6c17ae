"""Near-real-time tables over the intraday export, kept apart from history."""
