"""DataFrame transformations that build and validate the medallion layers and the star schema."""
