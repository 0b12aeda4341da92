"""DataFrame transformations that make up the metering pipeline."""
