"""The analytical jobs, as lazy ``DataFrame -> DataFrame`` functions."""
