"""DataFrame transformations. Key, time and sort columns are passed as explicit arguments."""
