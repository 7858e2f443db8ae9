"""DataFrame transformations. None of them processes an entire series, group or table in a single task."""
