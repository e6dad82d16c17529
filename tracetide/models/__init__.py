"""MLlib models trained on the trace.

Each module provides a function that builds examples from records, and a model class that can be fitted on
training examples, saved, loaded and applied to new examples.
"""
