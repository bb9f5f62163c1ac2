"""Models trained on historical picks."""
