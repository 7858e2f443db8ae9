"""Models. Each has a training function that takes prepared rows and parameters and returns a ``Model``.

See ``registry``.
"""
