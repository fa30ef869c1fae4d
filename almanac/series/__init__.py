"""Loading, validation and analysis of the monthly time series in the downloaded files."""
