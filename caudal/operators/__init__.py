"""DataFrame -> DataFrame steps. None collects table data to the driver."""
