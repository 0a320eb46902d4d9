"""Standard business reports and lookups.

Like all read-only queries, they take a `location`: either a lake root, whose stored tables they
read, or a folder of source tables, from which they derive the same tables on the fly.
"""
