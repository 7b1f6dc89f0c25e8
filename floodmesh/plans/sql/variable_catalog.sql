-- One row per file and variable with the known attributes.
SELECT file, variable, any_value(attrs['long_name']) AS long_name, any_value(attrs['units']) AS units,
       any_value(attrs['_FillValue']) AS fill_value, any_value(attrs['scale_factor']) AS scale_factor,
       any_value(attrs['valid_range']) AS valid_range, any_value(attrs['comment']) AS comment,
       CAST(any_value(cardinality(attrs)) AS INTEGER) AS n_attrs
FROM nc_variables GROUP BY file, variable
