"""Models trained on the friendship graph and on user feedback."""
