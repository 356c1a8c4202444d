"""Jobs that read from a ``Warehouse``, apply operators and stage table writes.

Writes from all jobs run inside one ``with Warehouse(...)`` block are committed together.
"""
