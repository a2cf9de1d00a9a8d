"""Pipeline steps implemented as storage-agnostic DataFrame transformations."""
