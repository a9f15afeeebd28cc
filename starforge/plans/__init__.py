"""Star builders, warehouse jobs, validation reports and analytics over the star."""
