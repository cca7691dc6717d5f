"""DataFrame-to-DataFrame operators. Column names follow the sensor messages; none collects to the driver."""
