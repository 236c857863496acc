"""Models trained on rental history."""
