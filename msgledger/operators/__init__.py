"""DataFrame transformations and model fitting, shared by batch and streaming jobs."""
