"""Models trained on stored bars."""
