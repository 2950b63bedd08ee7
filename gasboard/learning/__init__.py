"""Models trained on readings and reports."""
