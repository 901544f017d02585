"""DataFrame-to-DataFrame transformations, independent of table storage.

`ranking`, `joins`, `quantiles`, `sequences` and `graphs` are generic operators that stay parallel under
key skew. The other modules apply them to the shop's data.
"""
