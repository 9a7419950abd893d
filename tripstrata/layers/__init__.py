"""DataFrame transformations for each layer from RAW to Gold."""
