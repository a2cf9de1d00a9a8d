"""Jobs that operate on storage locations: publishing, dashboard refreshes, warehouse maintenance and pipelines."""
