"""Alternative imputation methods and uncertainty measures for the estimates."""
