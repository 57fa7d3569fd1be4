"""DataFrame-to-DataFrame transformations, independent of table storage.

All operators assume skewed data: a single movie, user or duplicate group may account for a third of the rows.
"""
