"""Jobs that train and persist models to impute missing values or assign peer groups."""
