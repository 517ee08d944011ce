"""End-to-end jobs: the published history, schema repair, dataset ingestion
and lake maintenance, plus the table-folder entry points in ``jobs``."""
