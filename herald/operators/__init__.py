"""DataFrame-to-DataFrame transformations the jobs are built from."""
