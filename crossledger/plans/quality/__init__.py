"""Data quality jobs that validate inputs and measure the accuracy of interpolated and imputed values."""
