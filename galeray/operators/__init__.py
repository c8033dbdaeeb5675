"""DataFrame transformations. They take no paths; `galeray.plans` connects them to storage."""
