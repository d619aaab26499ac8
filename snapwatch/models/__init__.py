"""Models trained on past silent changes to prioritize what to check next."""
