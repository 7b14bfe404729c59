"""Role-based data governance: column masking, row-level filtering of customers, and audits of both.

These jobs produce restricted datasets and views. They do not enforce access control: the storage layer and the catalog
must restrict access to the underlying files.
"""
