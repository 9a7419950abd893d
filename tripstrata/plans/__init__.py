"""Pipeline jobs: load RAW, refresh Bronze, build and validate the layers, and merge corrections."""
