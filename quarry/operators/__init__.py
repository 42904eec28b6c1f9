"""Reusable DataFrame -> DataFrame steps, composable with ``DataFrame.transform``."""
